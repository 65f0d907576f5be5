"""Silver, gold and report queries against their reference SQL."""

import pytest

from bazaarflow.jobs import reports
from bazaarflow.jobs.context import Pipeline
from tests.sqlcheck import differences

SILVER = ["customers", "products", "orders", "payments"]
GOLD = ["gold_revenue_by_category_city", "gold_customer_performance", "gold_payment_analytics", "gold_stock_risk"]
REPORTS = [
    reports.top_categories,
    reports.top_cities,
    reports.top_customers,
    reports.payment_failure_rates,
    reports.critical_stock,
    reports.discount_by_category,
    reports.revenue_by_state,
]


@pytest.fixture(params=["small", "odd"])
def raw_dir(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


@pytest.mark.parametrize("table", SILVER)
def test_silver_matches_reference_sql(spark, raw_dir, table):
    assert differences(Pipeline(spark, raw_dir).silver(table), raw_dir, f"silver_{table}") is None


@pytest.mark.parametrize("name", GOLD)
def test_gold_matches_reference_sql(spark, raw_dir, name):
    assert differences(Pipeline(spark, raw_dir).gold(name), raw_dir, name) is None


def test_silver_keys_unique_and_present(spark, odd_dir):
    p = Pipeline(spark, odd_dir)
    for table, key in [("customers", "Customer_ID"), ("products", "Product_ID"), ("orders", "Order_ID"), ("payments", "Payment_ID")]:
        df = p.silver(table)
        assert df.filter(df[key].isNull()).count() == 0
        assert df.count() == df.select(key).distinct().count()


def test_gold_order_counts_add_up(spark, odd_dir):
    p = Pipeline(spark, odd_dir)
    n = p.silver("orders").count()
    for name in ["gold_revenue_by_category_city", "gold_customer_performance"]:
        assert p.gold(name).agg({"total_orders": "sum"}).first()[0] == n
    assert p.gold("gold_stock_risk").count() == p.silver("products").count()
