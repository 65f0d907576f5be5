"""Reorder plans, stock for pending orders and moves between spend segments, against reference
SQL and small tables made up for the tests."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from bazaarflow.jobs import analytics, stock
from bazaarflow.jobs.context import Pipeline
from bazaarflow.plans import customers, inventory, reorder
from tests.sqlcheck import differences

TODAY = dt.date(2025, 12, 31)
SALES = "Product_ID long, Order_Date date, Quantity int"
CATALOG = "Product_ID long, Stock_Quantity int"


@pytest.fixture(params=["small", "odd"])
def raw_dir(request, small_dir):
    return small_dir if request.param == "small" else request.getfixturevalue("odd_dir")


def test_segment_migration_matches_reference_sql(spark, raw_dir):
    assert differences(analytics.segment_migration(spark, raw_dir), raw_dir, "segment_migration", places=2) is None


def test_allocation_matches_reference_sql(spark, raw_dir, tmp_path):
    got = stock.pending_order_allocation(spark, raw_dir, f"allocation_{raw_dir[-3:].replace('.', '')}", str(tmp_path))
    assert differences(got, raw_dir, "pending_order_allocation") is None


def test_a_customer_is_won_grows_and_is_lost(spark):
    rows = [(1, dt.date(2024, 1, 5), 60000.0), (1, dt.date(2024, 3, 5), 60000.0), (1, None, 9e9), (2, dt.date(2025, 4, 1), 1.0)]
    moves = customers.segment_migration(spark.createDataFrame(rows, "Customer_ID long, Order_Date date, Total_Amount double"))
    got = {(r.month, r.from_segment, r.to_segment): (r.customers, r.spend_change) for r in moves.collect()}
    assert got[dt.date(2024, 1, 1), None, "LOW VALUE"] == (1, 60000.0)
    assert got[dt.date(2024, 3, 1), "LOW VALUE", "MID VALUE"] == (1, 60000.0)
    assert got[dt.date(2025, 1, 1), "MID VALUE", "LOW VALUE"] == (1, -60000.0)
    assert got[dt.date(2025, 3, 1), "LOW VALUE", None] == (1, -60000.0)
    assert max(month for month, _, _ in got) == dt.date(2025, 4, 1) and len(got) == 16


def test_oldest_orders_are_served_first_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(inventory, "ORDERS_PER_BLOCK", 3)
    draw = np.random.default_rng(3)
    days = [None, TODAY, TODAY - dt.timedelta(days=1)]
    rows = [(k, int(draw.integers(1, 4)), days[draw.integers(3)], int(draw.integers(1, 6)), "Pending") for k in range(60)]
    rows += [(100, 1, dt.date(2020, 1, 1), 50, "Shipped"), (101, None, TODAY, 2, "Pending"), (102, 1, TODAY, 0, "Pending")]
    stocks = {1: 31, 2: None, 3: 1000}
    orders = spark.createDataFrame(rows, "Order_ID long, Product_ID long, Order_Date date, Quantity int, Order_Status string")
    got = {r.Order_ID: (r.allocated_quantity, r.short_quantity) for r in inventory.pending_order_allocation(orders, spark.createDataFrame(list(stocks.items()), CATALOG)).collect()}
    want, left = {}, {k: v or 0 for k, v in stocks.items()}
    for order, product, _, units, status in sorted(rows, key=lambda r: (r[2] or dt.date.max, r[0])):
        if status == "Pending" and units > 0:
            given = min(units, left.get(product, 0))
            left[product] = left.get(product, 0) - given
            want[order] = (given, units - given)
    assert got == want


@pytest.fixture(scope="module")
def sales(spark):
    """Products 0-199 sell about 2 units a month, 200-299 about 60, over two years and a half."""
    draw, rows = np.random.default_rng(5), []
    for product in range(300):
        for month in range(30):
            for _ in range(draw.poisson(2 if product < 200 else 60)):
                rows.append((product, TODAY - dt.timedelta(days=int(30 * month + draw.integers(30))), 1))
    return spark.createDataFrame(rows, SALES).cache()


def test_planned_units_last_for_95_of_100_months(spark, sales):
    catalog = spark.createDataFrame([(k, None if k % 2 else 5) for k in range(301)], CATALOG)
    plan = reorder.reorder_plan(sales, catalog, TODAY).cache()
    tested = [r for r in plan.collect() if r.as_of != TODAY]
    assert len(tested) == 301 == plan.count() - 301
    assert 0.9 <= np.mean([r.sold_units <= r.needed_units for r in tested]) <= 0.995
    for r in plan.filter(F.col("as_of") == F.lit(TODAY)).collect():
        assert r.order_quantity == max(r.needed_units - (0 if r.Product_ID % 2 else 5), 0)
        low, high = (2, 8) if r.Product_ID < 200 else (60, 90)
        assert r.Product_ID == 300 or low <= r.needed_units <= high
    costs = reorder.backtest_costs(plan).first()
    assert costs.products == 301 and costs.plan_cost < costs.plain_cost


def test_later_orders_never_change_the_backtest(spark, sales):
    catalog = spark.createDataFrame([(k, 1) for k in range(300)], CATALOG)
    past = F.col("Order_Date") <= F.lit(TODAY - dt.timedelta(days=30))

    def tested(orders):
        rows = reorder.reorder_plan(orders, catalog, TODAY).filter(F.col("as_of") != F.lit(TODAY)).collect()
        return {r.Product_ID: r.needed_units for r in rows}

    assert tested(sales) == tested(sales.filter(past))


def test_nothing_sold_yet(spark):
    catalog = spark.createDataFrame([(1, 1)], CATALOG)
    assert reorder.reorder_plan(spark.createDataFrame([], SALES), catalog, None).isEmpty()
    assert {r.needed_units for r in reorder.reorder_plan(spark.createDataFrame([], SALES), catalog, TODAY).collect()} == {0}


@pytest.mark.parametrize("size", ["small_dir", "mid_dir"])
def test_reorder_backtest_beats_the_plain_guess(spark, request, size):
    folder = request.getfixturevalue(size)
    plan = stock.reorder_plan(spark, folder)
    assert plan.count() == 2 * Pipeline(spark, folder).silver("products").count()
    costs = Pipeline(spark, folder).store.read("reorder_plan_backtest").first()
    assert 0 < costs.plan_cost <= costs.plain_cost
