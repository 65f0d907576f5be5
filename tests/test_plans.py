"""Physical plans of the analysis queries: everything runs in the JVM (no Python
evaluation), no Cartesian product or nested-loop join, and scans read only the columns
they need."""

import contextlib
import io

import pytest

from bazaarflow.jobs import analytics, reports
from bazaarflow.jobs.context import Pipeline

LAZY = [
    reports.top_categories, reports.top_cities, reports.top_customers, reports.payment_failure_rates,
    reports.critical_stock, reports.discount_by_category, reports.revenue_by_state,
    analytics.daily_revenue, analytics.monthly_category_revenue, analytics.revenue_by_payment_mode,
    analytics.order_status_summary, analytics.weekday_revenue, analytics.cumulative_monthly_revenue,
    analytics.category_status_pivot, analytics.membership_tier_revenue, analytics.device_channel_revenue,
    analytics.state_category_rollup, analytics.discount_level_analysis, analytics.product_return_rate,
    analytics.top_products_per_category, analytics.customer_order_concentration, analytics.customer_rfm,
    analytics.monthly_cohort_retention, analytics.repeat_purchase_rate, analytics.monthly_payment_failure_rate,
    analytics.refund_turnaround, analytics.payments_with_orders, analytics.payment_attempts_per_order,
    analytics.orphan_payments, analytics.orders_unknown_customer, analytics.orders_unknown_product,
    analytics.unsold_products, analytics.payment_mode_mismatch, analytics.refund_exceeds_order,
    analytics.payment_before_order, analytics.order_amount_mismatch, analytics.conflicting_duplicates,
    analytics.expectation_metrics, analytics.stock_value_by_category, analytics.approx_distinct_customers_by_city,
    analytics.approx_daily_active_customers, analytics.approx_top_products, analytics.order_value_percentiles,
    analytics.stratified_order_sample, analytics.update_file_summary, analytics.late_update_lines,
    analytics.product_demand_forecast, analytics.stock_out_date_forecast,
]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF"]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("query", LAZY, ids=lambda f: f.__name__)
def test_plan_stays_in_jvm_without_cross_joins(spark, small_dir, query):
    text = plan_text(query(spark, small_dir))
    assert not [op for op in FORBIDDEN if op in text]


def test_scan_prunes_columns_and_pushes_filters(spark, small_dir):
    p = Pipeline(spark, small_dir)
    text = plan_text(analytics.late_update_lines(spark, small_dir))
    assert "ReadSchema: struct<Order_ID:bigint,file_name:string,line_no:bigint,batch_date:date,received_at:timestamp>" in text
    orders = p.silver("orders").filter("Order_ID = 5")
    assert "PushedFilters: [IsNotNull(Order_ID), EqualTo(Order_ID,5)]" in plan_text(orders)


def test_dedup_reduces_before_the_shuffle(spark, small_dir):
    text = plan_text(Pipeline(spark, small_dir).cleaned("orders"))
    assert "partial_min" in text
    assert text.index("partial_min") > text.index("Exchange")  # formatted plans list the partial step after the exchange node


def test_ranked_top_products_limit_before_the_shuffle(spark, small_dir):
    text = plan_text(analytics.top_products_per_category(spark, small_dir))
    assert "WindowGroupLimit" in text and "Partial" in text
