"""Market-basket mining against brute force; models and forecasts for shape, ranges
and held-out evaluation."""

import itertools
import math

import pytest
from pyspark.sql import functions as F

from bazaarflow.jobs import analytics
from bazaarflow.jobs.context import Pipeline
from bazaarflow.plans import mining, models


def _baskets(spark, raw_dir):
    p = Pipeline(spark, raw_dir)
    enriched = p.silver("orders").join(p.silver("products").select("Product_ID", "Category"), "Product_ID", "left")
    baskets = {}
    for r in enriched.filter("Category IS NOT NULL").select("Customer_ID", "Category").collect():
        baskets.setdefault(r[0], set()).add(r[1])
    return list(baskets.values())


def test_frequent_category_sets_brute_force(spark, small_dir):
    baskets = _baskets(spark, small_dir)
    n = len(baskets)
    want, level = {}, [frozenset([c]) for c in sorted(set().union(*baskets))]
    while level:
        counted = {s: sum(1 for b in baskets if s <= b) for s in level}
        kept = {s: c for s, c in counted.items() if c * 100 >= n}
        want.update(kept)
        items = sorted(set().union(*kept)) if kept else []
        size = len(next(iter(kept))) + 1 if kept else 0
        level = [frozenset(c) for c in itertools.combinations(items, size)
                 if all(frozenset(sub) in kept for sub in itertools.combinations(c, size - 1))]
    got = {frozenset(r["categories"]): (r["support"], r["set_size"], r["support_pct"])
           for r in analytics.frequent_category_sets(spark, small_dir).collect()}
    assert set(got) == set(want)
    for s, (support, size, pct) in got.items():
        assert support == want[s] and size == len(s) and math.isclose(pct, support * 100 / n)


@pytest.mark.parametrize("folder, threshold", [("odd", 8), ("sf0.01", 50), ("sf0.01", 70)])
def test_frequent_product_pairs_brute_force(spark, data_root, folder, threshold):
    orders = Pipeline(spark, f"{data_root}/{folder}").silver("orders").filter("Product_ID IS NOT NULL")
    bought = {}
    for r in orders.select("Customer_ID", "Product_ID").distinct().collect():
        bought.setdefault(r[0], set()).add(r[1])
    buyers = {}
    for items in bought.values():
        for i in items:
            buyers[i] = buyers.get(i, 0) + 1
    common = {}
    for items in bought.values():
        for a, b in itertools.combinations(sorted(items), 2):
            common[(a, b)] = common.get((a, b), 0) + 1
    want = {k: v for k, v in common.items() if v >= threshold}
    got = {(r[0], r[1]): (r[2], r[3]) for r in mining.frequent_product_pairs(orders, threshold).collect()}
    assert set(got) == set(want)
    n = len(bought)
    for (a, b), (c, lift) in got.items():
        assert c == want[(a, b)] and math.isclose(lift, c * n / (buyers[a] * buyers[b]))


def test_spend_clusters_cover_each_buyer_once(spark, small_dir):
    out = analytics.customer_spend_clusters(spark, small_dir)
    buyers = Pipeline(spark, small_dir).silver("orders").select("Customer_ID").distinct()
    assert out.count() == out.select("Customer_ID").distinct().count() == buyers.count()
    assert {r[0] for r in out.select("cluster").distinct().collect()} <= set(range(4))


def test_payment_failure_model_scores_every_attempt(spark, small_dir):
    out = analytics.payment_failure_model(spark, small_dir)
    assert out.count() == Pipeline(spark, small_dir).silver("payments").count()
    stats = out.agg(F.min("failure_probability"), F.max("failure_probability"), F.first("holdout_auc")).first()
    assert 0.0 <= stats[0] <= stats[1] <= 1.0 and 0.0 <= stats[2] <= 1.0


def test_return_risk_model_scores_open_orders(spark, small_dir):
    out = analytics.return_risk_model(spark, small_dir)
    open_orders = Pipeline(spark, small_dir).silver("orders").filter(F.col("Order_Status").isin("Pending", "Shipped"))
    assert out.count() == open_orders.count()
    assert out.filter((F.col("return_probability") < 0) | (F.col("return_probability") > 1)).count() == 0


def test_forecasts_are_consistent(spark, small_dir):
    forecast = analytics.product_demand_forecast(spark, small_dir)
    products = Pipeline(spark, small_dir).silver("products").count()
    assert forecast.count() == 30 * products
    stock = analytics.stock_out_date_forecast(spark, small_dir)
    assert stock.count() == products
    bad = stock.filter((F.col("daily_rate") > 0) & (F.col("Stock_Quantity") > 0) & F.col("days_to_stock_out").isNull())
    assert bad.count() == 0
    unknown = stock.filter("Stock_Quantity IS NULL")
    assert unknown.filter("stock_out_date IS NOT NULL OR reorder_date IS NOT NULL").isEmpty()
    assert stock.filter("Reorder_Level IS NULL AND reorder_date IS NOT NULL").isEmpty()


def test_binary_auc_matches_pairwise_count(spark):
    from bazaarflow.plans.models import binary_auc

    rows = [(0.9, 1), (0.8, 0), (0.7, 1), (0.4, 0), (0.4, 1), (0.1, 0)]
    df = spark.createDataFrame(rows, "p double, label int")
    pos = [p for p, y in rows if y == 1]
    neg = [p for p, y in rows if y == 0]
    want = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg) / (len(pos) * len(neg))
    got = df.select(binary_auc(df, "label", F.col("p")).alias("auc")).first()[0]
    assert math.isclose(got, want)


def _count_reads(df):
    """``df`` and a counter of its rows that goes on each time it is computed."""
    read = df.sparkSession.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count, df.schema), read


def test_category_baskets_are_made_once(spark, small_dir):
    p = Pipeline(spark, small_dir)
    orders, read = _count_reads(p.silver("orders"))
    mining.frequent_category_sets(orders, p.silver("products")).collect()
    assert read.value == p.silver("orders").count()


def test_payment_features_are_made_once(spark, small_dir):
    p = Pipeline(spark, small_dir)
    payments, read = _count_reads(p.silver("payments"))
    models.payment_failure_model(payments, p.silver("orders"), p.silver("products")).collect()
    assert read.value == p.silver("payments").count()


def test_return_features_are_made_once(spark, small_dir):
    p = Pipeline(spark, small_dir)
    orders, read = _count_reads(p.silver("orders"))
    models.return_risk_model(orders, p.silver("products"), p.silver("customers")).collect()
    assert read.value <= 2 * p.silver("orders").count()  # once for the rows, once for the customers' history
