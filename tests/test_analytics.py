"""Analysis, integrity and update-file queries against their reference SQL, and the
approximate queries against exact answers within their stated error bounds."""

import math

import pytest
from pyspark.sql import functions as F

from bazaarflow.jobs import analytics
from bazaarflow.jobs.context import Pipeline
from tests.sqlcheck import differences

EXACT = [
    analytics.daily_revenue,
    analytics.monthly_category_revenue,
    analytics.revenue_by_payment_mode,
    analytics.order_status_summary,
    analytics.weekday_revenue,
    analytics.cumulative_monthly_revenue,
    analytics.category_status_pivot,
    analytics.membership_tier_revenue,
    analytics.device_channel_revenue,
    analytics.state_category_rollup,
    analytics.discount_level_analysis,
    analytics.product_return_rate,
    analytics.top_products_per_category,
    analytics.customer_order_concentration,
    analytics.customer_rfm,
    analytics.monthly_cohort_retention,
    analytics.repeat_purchase_rate,
    analytics.monthly_payment_failure_rate,
    analytics.refund_turnaround,
    analytics.payments_with_orders,
    analytics.payment_attempts_per_order,
    analytics.orphan_payments,
    analytics.orders_unknown_customer,
    analytics.orders_unknown_product,
    analytics.unsold_products,
    analytics.payment_mode_mismatch,
    analytics.refund_exceeds_order,
    analytics.payment_before_order,
    analytics.order_amount_mismatch,
    analytics.conflicting_duplicates,
    analytics.expectation_metrics,
    analytics.rejected_rows,
    analytics.stock_value_by_category,
    analytics.update_file_summary,
    analytics.late_update_lines,
]


@pytest.fixture(params=["small", "odd"])
def raw_dir(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def _within(estimate, exact):
    return abs(estimate - exact) <= (2 if exact < 40 else 0.05 * exact)


def test_approx_distinct_customers_by_city(spark, mid_dir):
    p = Pipeline(spark, mid_dir)
    got = {r["City"]: r["approx_customers"] for r in analytics.approx_distinct_customers_by_city(spark, mid_dir).collect()}
    enriched = p.silver("orders").join(p.silver("customers").select("Customer_ID", "City"), "Customer_ID", "left")
    exact = {r["City"]: r["n"] for r in enriched.groupBy("City").agg(F.count_distinct("Customer_ID").alias("n")).collect()}
    assert got.keys() == exact.keys()
    assert all(_within(got[k], exact[k]) for k in exact)


def test_approx_daily_active_customers(spark, mid_dir):
    orders = Pipeline(spark, mid_dir).silver("orders").filter("Order_Date IS NOT NULL")
    exact = {r[0]: r[1] for r in orders.groupBy("Order_Date").agg(F.count_distinct("Customer_ID")).collect()}
    got = {r[0]: r[1] for r in analytics.approx_daily_active_customers(spark, mid_dir).collect()}
    assert got.keys() == exact.keys()
    assert all(_within(got[k], exact[k]) for k in exact)


def test_approx_top_products(spark, mid_dir):
    sold = Pipeline(spark, mid_dir).silver("orders").filter("Product_ID IS NOT NULL AND Quantity > 0")
    exact = {r[0]: r[1] for r in sold.groupBy("Product_ID").agg(F.sum("Quantity")).collect()}
    total = sum(exact.values())
    got = {r["Product_ID"]: r["approx_units"] for r in analytics.approx_top_products(spark, mid_dir).collect()}
    assert {k for k, v in exact.items() if v > 0.01 * total} <= got.keys()
    assert all(exact[k] >= 0.005 * total and abs(v - exact[k]) <= 0.001 * total for k, v in got.items())


def test_order_value_percentiles(spark, mid_dir):
    p = Pipeline(spark, mid_dir)
    enriched = p.silver("orders").join(p.silver("products").select("Product_ID", "Category"), "Product_ID", "left")
    values = {}
    for r in enriched.select("Category", "Total_Amount").collect():
        values.setdefault(r[0], []).append(r[1])
    for row in analytics.order_value_percentiles(spark, mid_dir).collect():
        vals = sorted(values[row["Category"]])
        n = len(vals)
        assert row["order_count"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            ranks = [i + 1 for i, v in enumerate(vals) if v == row[col]]
            target = math.ceil(q * n)
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_stratified_sample_is_reproducible_and_sized(spark, mid_dir):
    first = analytics.stratified_order_sample(spark, mid_dir)
    again = analytics.stratified_order_sample(spark, mid_dir).repartition(7)
    ids = sorted(r[0] for r in first.select("Order_ID").collect())
    assert ids == sorted(r[0] for r in again.select("Order_ID").collect())
    assert len(ids) == len(set(ids))
    p = Pipeline(spark, mid_dir)
    enriched = p.silver("orders").join(p.silver("products").select("Product_ID", "Category"), "Product_ID", "left")
    sizes = {r[0]: r[1] for r in enriched.groupBy("Category").count().collect()}
    drawn = {r[0]: r[1] for r in first.groupBy("Category").count().collect()}
    for cat, n in sizes.items():
        assert abs(drawn.get(cat, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2


@pytest.mark.parametrize("query", [analytics.category_monthly_growth, analytics.refund_rate_by_category], ids=lambda f: f.__name__)
def test_added_queries_match_reference_sql(spark, raw_dir, query):
    assert differences(query(spark, raw_dir), raw_dir, query.__name__) is None


def test_forecast_stock_cover(spark, small_dir):
    out = analytics.forecast_stock_cover(spark, small_dir)
    p = Pipeline(spark, small_dir)
    assert out.count() == p.silver("products").count()
    yearly = {r["Product_ID"]: r["days_of_stock_remaining"] for r in p.gold("gold_stock_risk").collect()}
    assert all(r["days_of_cover_yearly_rate"] == yearly[r["Product_ID"]] for r in out.collect())
