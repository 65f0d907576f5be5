"""Analysis jobs over the clean layers of one raw folder.  Each reads the exports,
builds silver (and gold where needed) lazily and returns the analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaarflow.jobs.context import Pipeline
from bazaarflow.plans import approximate, customers, identity, integrity, inventory, mining, models, payments, sales, updates


def _p(spark: SparkSession, raw_dir: str) -> Pipeline:
    return Pipeline(spark, raw_dir)


# -- sales ------------------------------------------------------------------------------
def daily_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders, revenue and distinct buying customers per order day."""
    return sales.daily_revenue(_p(spark, raw_dir).silver("orders"))


def monthly_category_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Revenue, orders and units per calendar month and product category."""
    p = _p(spark, raw_dir)
    return sales.monthly_category_revenue(p.silver("orders"), p.silver("products"))


def revenue_by_payment_mode(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders, revenue and revenue share per order payment mode."""
    return sales.revenue_by_payment_mode(_p(spark, raw_dir).silver("orders"))


def order_status_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders, revenue and order share per order status."""
    return sales.order_status_summary(_p(spark, raw_dir).silver("orders"))


def weekday_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders and revenue per day of the week."""
    return sales.weekday_revenue(_p(spark, raw_dir).silver("orders"))


def cumulative_monthly_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly revenue with a running total."""
    return sales.cumulative_monthly_revenue(_p(spark, raw_dir).silver("orders"))


def category_status_pivot(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Order counts per category, one column per order status."""
    p = _p(spark, raw_dir)
    return sales.category_status_pivot(p.silver("orders"), p.silver("products"))


def membership_tier_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Buyers, orders, revenue and spend per buyer per membership label."""
    p = _p(spark, raw_dir)
    return sales.membership_tier_revenue(p.silver("orders"), p.silver("customers"))


def device_channel_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Buyers, orders and revenue per preferred device label."""
    p = _p(spark, raw_dir)
    return sales.device_channel_revenue(p.silver("orders"), p.silver("customers"))


def state_category_rollup(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Revenue by state and category with subtotals and a grand total."""
    p = _p(spark, raw_dir)
    return sales.state_category_rollup(p.silver("orders"), p.silver("customers"), p.silver("products"))


def discount_level_analysis(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders, revenue and discount per catalog discount percentage."""
    p = _p(spark, raw_dir)
    return sales.discount_level_analysis(p.silver("orders"), p.silver("products"))


def product_return_rate(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders, returns and return rate per product."""
    p = _p(spark, raw_dir)
    return sales.product_return_rate(p.silver("orders"), p.silver("products"))


def top_products_per_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The five best-selling products by units within each category (ties kept)."""
    p = _p(spark, raw_dir)
    return sales.top_products_per_category(p.silver("orders"), p.silver("products"))


def customer_order_concentration(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The twenty customers with the most orders and their share of all orders."""
    return sales.customer_order_concentration(_p(spark, raw_dir).silver("orders"))


# -- customers --------------------------------------------------------------------------
def customer_rfm(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Recency, frequency and monetary value of every customer with orders."""
    return customers.customer_rfm(_p(spark, raw_dir).silver("orders"))


def monthly_cohort_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Retention of monthly first-order cohorts."""
    return customers.monthly_cohort_retention(_p(spark, raw_dir).silver("orders"))


def repeat_purchase_rate(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Share of buyers ordering more than once, per membership label."""
    p = _p(spark, raw_dir)
    return customers.repeat_purchase_rate(p.silver("orders"), p.silver("customers"))


# -- payments ---------------------------------------------------------------------------
def monthly_payment_failure_rate(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Payment failure rate per month and payment mode."""
    return payments.monthly_payment_failure_rate(_p(spark, raw_dir).silver("payments"))


def refund_turnaround(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Refunds, refunded amount and days to refund per payment mode."""
    return payments.refund_turnaround(_p(spark, raw_dir).silver("payments"))


def payments_with_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each payment with its order's attributes."""
    p = _p(spark, raw_dir)
    return payments.payments_with_orders(p.silver("payments"), p.silver("orders"))


def payment_attempts_per_order(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Payment attempts and outcomes per order."""
    p = _p(spark, raw_dir)
    return payments.payment_attempts_per_order(p.silver("orders"), p.silver("payments"))


def payment_retry_success(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders whose first payment failed and how many succeeded later, per payment mode."""
    return payments.payment_retry_success(_p(spark, raw_dir).silver("payments"))


def order_settlement_exceptions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders whose payments or refunds do not fit their status."""
    p = _p(spark, raw_dir)
    return payments.order_settlement_exceptions(p.silver("orders"), p.silver("payments"))


# -- integrity --------------------------------------------------------------------------
def orphan_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Payments whose order is not among the clean orders."""
    p = _p(spark, raw_dir)
    return integrity.orphan_payments(p.silver("payments"), p.silver("orders"))


def orders_unknown_customer(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customer ids on orders missing from clean customers."""
    p = _p(spark, raw_dir)
    return integrity.orders_unknown_customer(p.silver("orders"), p.silver("customers"))


def orders_unknown_product(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Product ids on orders that are null or missing from clean products."""
    p = _p(spark, raw_dir)
    return integrity.orders_unknown_product(p.silver("orders"), p.silver("products"))


def unsold_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Clean products that no clean order refers to."""
    p = _p(spark, raw_dir)
    return integrity.unsold_products(p.silver("products"), p.silver("orders"))


def payment_mode_mismatch(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Payments whose mode differs from their order's."""
    p = _p(spark, raw_dir)
    return integrity.payment_mode_mismatch(p.silver("payments"), p.silver("orders"))


def refund_exceeds_order(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Payments refunding more than their order's total."""
    p = _p(spark, raw_dir)
    return integrity.refund_exceeds_order(p.silver("payments"), p.silver("orders"))


def payment_before_order(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Payments dated before their order, or refunds before their payment."""
    p = _p(spark, raw_dir)
    return integrity.payment_before_order(p.silver("payments"), p.silver("orders"))


def order_amount_mismatch(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders whose total disagrees with their price, quantity and charges."""
    return integrity.order_amount_mismatch(_p(spark, raw_dir).silver("orders"))


def conflicting_duplicates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Keys on several raw lines with differing contents, per export."""
    p = _p(spark, raw_dir)
    return integrity.conflicting_duplicates({name: p.raw(name) for name, _ in integrity.RAW_KEYS.values()})


def expectation_metrics(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Passing and failing rows per silver table and rule, computed without storing
    anything (one aggregation per table); ``pipeline.expectation_metrics`` counts them
    while it writes the silver tables."""
    p = _p(spark, raw_dir)
    return integrity.expectation_metrics({t: p.cleaned(t) for t in ("customers", "products", "orders", "payments")})


def rejected_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Quarantine list of the rows silver drops, stored as ``silver_rejected_rows``."""
    p = _p(spark, raw_dir)
    rows = integrity.rejected_rows({t: p.cleaned(t) for t in ("customers", "products", "orders", "payments")})
    return p.store.write(rows, "silver_rejected_rows", "Rows removed by silver drop rules, with the rules they fail",
                         {"quality": "silver"})


# -- inventory --------------------------------------------------------------------------
def stock_value_by_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stock units, stock value and at-risk products per category."""
    p = _p(spark, raw_dir)
    return inventory.stock_value_by_category(p.gold("gold_stock_risk"), p.silver("products"))


# -- approximate and sampling -----------------------------------------------------------
def approx_distinct_customers_by_city(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Estimated distinct buying customers per customer city."""
    p = _p(spark, raw_dir)
    return approximate.approx_distinct_customers_by_city(p.silver("orders"), p.silver("customers"))


def approx_daily_active_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Estimated distinct buying customers per order day."""
    return approximate.approx_daily_active_customers(_p(spark, raw_dir).silver("orders"))


def approx_top_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Products selling more than one percent of all units."""
    return approximate.approx_top_products(_p(spark, raw_dir).silver("orders"))


def order_value_percentiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile order value per category."""
    p = _p(spark, raw_dir)
    return approximate.order_value_percentiles(p.silver("orders"), p.silver("products"))


def stratified_order_sample(spark: SparkSession, raw_dir: str) -> DataFrame:
    """A reproducible one-percent sample of orders, drawn within each category."""
    p = _p(spark, raw_dir)
    return approximate.stratified_order_sample(p.silver("orders"), p.silver("products"))


# -- update files -----------------------------------------------------------------------
def update_file_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Health of each daily order update file."""
    return updates.update_file_summary(_p(spark, raw_dir).updates())


def late_update_lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Update lines that arrived after the day their file covers."""
    return updates.late_update_lines(_p(spark, raw_dir).updates())


# -- mining, models and forecasts -------------------------------------------------------
def frequent_category_sets(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Category sets bought by at least one percent of buying customers."""
    p = _p(spark, raw_dir)
    return mining.frequent_category_sets(p.silver("orders"), p.silver("products"))


def frequent_product_pairs(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Product pairs bought by at least fifty common customers, with lift."""
    return mining.frequent_product_pairs(_p(spark, raw_dir).silver("orders"))


def _model_dir(p: Pipeline, name: str) -> str:
    return f"{p.store.root}/models/{name}"


def customer_spend_clusters(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Buying customers clustered by recency, frequency and spend."""
    p = _p(spark, raw_dir)
    return models.customer_spend_clusters(p.silver("orders"), model_dir=_model_dir(p, "customer_spend_clusters"))


def payment_failure_model(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Failure probability of every payment attempt from a trained model."""
    p = _p(spark, raw_dir)
    return models.payment_failure_model(
        p.silver("payments"), p.silver("orders"), p.silver("products"), _model_dir(p, "payment_failure_model")
    )


def return_risk_model(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return probability of every open order from a trained model."""
    p = _p(spark, raw_dir)
    return models.return_risk_model(
        p.silver("orders"), p.silver("products"), p.silver("customers"), _model_dir(p, "return_risk_model")
    )


def product_demand_forecast(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Units per product for each of the next thirty days."""
    p = _p(spark, raw_dir)
    return models.product_demand_forecast(p.silver("orders"), p.silver("products"))


def stock_out_date_forecast(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Forecast stock-out and reorder dates per product."""
    p = _p(spark, raw_dir)
    return models.stock_out_date_forecast(p.silver("orders"), p.silver("products"))


# -- further analyses -------------------------------------------------------------------
def category_monthly_growth(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Category revenue per month with month-over-month growth."""
    p = _p(spark, raw_dir)
    return sales.category_monthly_growth(p.silver("orders"), p.silver("products"))


def refund_rate_by_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Refunded amount against revenue per product category."""
    p = _p(spark, raw_dir)
    return payments.refund_rate_by_category(p.silver("payments"), p.silver("orders"), p.silver("products"))


def forecast_stock_cover(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Days of stock cover at the forecast demand rate against the yearly rate."""
    p = _p(spark, raw_dir)
    return models.forecast_stock_cover(p.silver("orders"), p.silver("products"))


# -- behaviour over time ----------------------------------------------------------------
def payments_with_order_version(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each payment and refund beside its order as it stood on that day."""
    p = _p(spark, raw_dir)
    versions = updates.order_versions(p.silver("orders"), updates.clean_update_lines(p.updates()))
    return payments.payments_with_order_version(p.silver("payments"), versions)


def time_to_next_order(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Share of customers still waiting to order again, by days waited and membership label."""
    p = _p(spark, raw_dir)
    return customers.time_to_next_order(p.silver("orders"), p.silver("customers"))


def segment_migration(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customers moving between spend segments, month by month."""
    return customers.segment_migration(_p(spark, raw_dir).silver("orders"))


def unusual_sales_days(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Days on which a category had far more or fewer orders than usual for that weekday."""
    p = _p(spark, raw_dir)
    return sales.unusual_sales_days(p.silver("orders"), p.silver("products"))


def category_purchase_sequences(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Product categories that at least one percent of customers buy one after another."""
    p = _p(spark, raw_dir)
    return mining.category_purchase_sequences(p.silver("orders"), p.silver("products"))


def customer_identity_matches(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Pairs of customers who may be one person registered twice."""
    return identity.customer_identity_matches(_p(spark, raw_dir).silver("customers"))


def buyers_by_period(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Estimated distinct buyers of the week, month and year up to every order day.

    The answer comes from stored daily summaries, ``daily_buyers``.  A run renews those of
    days whose orders changed and keeps all others."""
    p = _p(spark, raw_dir)
    orders, name = p.silver("orders"), "daily_buyers"
    digests = approximate.order_day_digests(orders)
    if p.store.exists(name):
        kept = p.store.read(name).join(digests, ["order_date", "digest"], "left_semi")
        changed = digests.join(kept, "order_date", "left_anti")
        orders = orders.join(changed.select(changed["order_date"].alias("Order_Date")), "Order_Date", "left_semi")
        rows = approximate.daily_buyer_sketches(orders).join(changed, "order_date").unionByName(kept)
    else:
        rows = approximate.daily_buyer_sketches(orders).join(digests, "order_date")
    return approximate.buyers_by_period(p.store.write(rows, name, "Each order day's buyers as a mergeable sketch", {"quality": "gold"}))
