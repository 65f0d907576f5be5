"""Recommendations over small made-up orders, and their rules over sample exports."""

import datetime as dt

import pytest

from bazaarflow.jobs import recommendations as jobs
from bazaarflow.jobs.context import Pipeline
from bazaarflow.plans import recommendations as plans
from bazaarflow.plans import silver

START = dt.date(2024, 1, 1)
ORDERS = "Customer_ID long, Product_ID long, Order_Date date"


def day(n: int) -> dt.date:
    return START + dt.timedelta(days=n)


@pytest.fixture(scope="module")
def products(spark):
    """Products 0-29 are Books, 30-59 Toys; 7 is no longer sold."""
    rows = [(k, "Books" if k < 30 else "Toys", "Discontinued" if k == 7 else None) for k in range(60)]
    return spark.createDataFrame(rows, "Product_ID long, Category string, Product_Status string")


@pytest.fixture(scope="module")
def orders(spark):
    """Readers stay with books and players with toys; toys sell slightly better."""
    rows = []
    for c in range(300):
        first = 0 if c % 2 else 30
        rows += [(c, first + (c + k * 7) % 30, day(k * 25)) for k in range(8 if c % 2 else 9)]
    rows += [(999, k, day(3)) for k in range(60) if k not in (12, 44, 58)]  # has nearly everything
    return spark.createDataFrame(rows + [(998, None, day(5))], ORDERS)


def test_customers_get_what_their_taste_prefers(orders, products):
    rows = plans.recommend(orders, products, day(150)).collect()
    own = {}
    for r in sorted(rows, key=lambda r: r["rank"]):
        own.setdefault(r.Customer_ID, []).append(r.Product_ID)
    bought = {(r.Customer_ID, r.Product_ID) for r in orders.collect() if r.Order_Date <= day(150)}
    assert not bought & {(c, x) for c, items in own.items() for x in items}
    assert all(len(set(items)) == 10 and 7 not in items for c, items in own.items() if c != 999)
    assert sorted(own[999]) == [12, 44, 58] and len(own[998]) == 10
    assert all(x < 30 for c in range(1, 300, 2) for x in own[c]) and all(x >= 30 for c in range(0, 300, 2) for x in own[c])


def test_taste_finds_more_than_best_sellers(orders, products):
    hits = [plans.count_hits(plans.recommend(orders, products, day(110), personal), orders).first() for personal in (True, False)]
    assert hits[0].hits > 1.3 * hits[1].hits > 0


def test_later_orders_change_nothing(orders, products):
    early = plans.recommend(orders.filter(orders.Order_Date <= day(100)), products, day(100))
    assert sorted(early.collect()) == sorted(plans.recommend(orders, products, day(100)).collect())


def test_backtest_keeps_up_with_best_sellers(spark, mid_dir):
    jobs.product_recommendations(spark, mid_dir)
    hits = {r.method: r.hits for r in Pipeline(spark, mid_dir).store.read("product_recommendation_backtest").collect()}
    assert hits["same taste"] >= 0.9 * hits["best sellers"] - 2


def test_exports_are_cleaned_once(spark, small_dir, monkeypatch):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    clean = silver.CLEANERS["orders"]
    monkeypatch.setitem(silver.CLEANERS, "orders", lambda bronze: clean(bronze.mapInArrow(count, bronze.schema)))
    p = Pipeline(spark, small_dir, use_stored=False)
    monkeypatch.setattr(jobs, "Pipeline", lambda *_: p)
    jobs.product_recommendations(spark, small_dir).collect()
    assert read.value == p.raw("raw_orders").count()
