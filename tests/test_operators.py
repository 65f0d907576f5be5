"""Each DataFrame operator on small hand-built rows, including nulls and repeated keys."""

import datetime as dt

from pyspark.sql import functions as F

from bazaarflow.operators import (
    conditional_counts,
    distinct_count,
    drop_columns,
    filter_rows,
    group_metrics,
    join_aggregate,
    join_keep_left,
    lookup_join,
    project,
    rank_within,
    reaggregate,
    rename_columns,
    row_count,
    sort_rows,
    stamp_layer,
    star_join,
    top_k,
    top_n_with_ties,
)
from bazaarflow.operators.relational import share_of_total

FACT = [(1, 10, "a", 5.0), (2, 10, "b", 7.5), (3, 20, None, 1.0), (4, None, "a", 2.0), (5, 30, "a", None)]


def _fact(spark):
    return spark.createDataFrame(FACT, "id long, k long, tag string, amount double")


def test_renames_drops_projection_and_filters(spark):
    df = spark.createDataFrame([(1, 2)], "`Quantity (nos.)` int, _c9 int")
    renamed = rename_columns(df, {"Quantity (nos.)": "Quantity", "missing": "ignored"})
    assert renamed.columns == ["Quantity", "_c9"]
    assert drop_columns(renamed, ["_c9", "missing"]).columns == ["Quantity"]
    fact = _fact(spark)
    assert project(fact, ["tag", "id"]).columns == ["tag", "id"]
    assert sorted(r.id for r in filter_rows(fact, "tag", "a").collect()) == [1, 4, 5]


def test_stamp_layer_replaces_audit_columns(spark):
    at = F.lit(dt.datetime(2026, 1, 1, 6, 0))
    bronze = stamp_layer(_fact(spark), "bronze", at)
    assert bronze.columns[-2:] == ["_ingested_at", "_pipeline_layer"]
    silver = stamp_layer(bronze, "silver")
    assert silver.columns[-2:] == ["_silver_processed_at", "_pipeline_layer"] and "_ingested_at" not in silver.columns
    assert {r[0] for r in silver.select("_pipeline_layer").distinct().collect()} == {"silver"}


def test_joins_keep_every_fact_row(spark):
    fact = _fact(spark)
    dim = spark.createDataFrame([(10, "ten", "x"), (20, "twenty", "y")], "k long, name string, tag string")
    joined = lookup_join(fact, dim, "k", ["name"])
    assert joined.count() == len(FACT) and joined.filter("name IS NULL").count() == 2
    kept = join_keep_left(fact, dim, "k")
    assert sorted((r.id, r.tag) for r in kept.collect()) == [(1, "a"), (2, "b"), (3, None), (4, "a"), (5, "a")]
    second = spark.createDataFrame([("a", 1)], "tag string, flag int")
    chained = star_join(fact, [(dim, "k", ["name"]), (second, "tag", ["flag"])])
    assert chained.count() == len(FACT) and chained.filter("flag = 1").count() == 3
    totals = join_aggregate(dim, fact, "k", [F.sum("amount").alias("total")])
    assert {r.k: r.total for r in totals.collect()} == {10: 12.5, 20: 1.0}


def test_aggregations(spark):
    fact = _fact(spark)
    metrics = group_metrics(fact, ["tag"], {"n": F.count("amount"), "s": F.sum("amount")})
    assert {r.tag: (r.n, r.s) for r in metrics.collect()} == {"a": (2, 7.0), "b": (1, 7.5), None: (1, 1.0)}
    counts = conditional_counts(fact, ["k"], {"big": F.col("amount") > 3})
    assert {r.k: r.big for r in counts.collect()} == {10: 2, 20: 0, 30: 0, None: 0}
    distinct = distinct_count(fact, ["tag"], "k", "keys")
    assert {r.tag: r.keys for r in distinct.collect()} == {"a": 2, "b": 1, None: 1}
    assert row_count(fact).first()[0] == len(FACT)
    summary = spark.createDataFrame([("x", 1.25, 2, 1.25), ("x", 2.0, 3, 0.5), ("y", 3.0, 1, 3.0)], "g string, r double, n long, m double")
    coarse = reaggregate(summary, ["g"], sums={"r": "r"}, counts={"n": "n"}, means={"m": "m"})
    assert {r.g: (r.r, r.n, r.m) for r in coarse.collect()} == {"x": (3.25, 5, 0.88), "y": (3.0, 1, 3.0)}


def test_sorting_and_ranking(spark):
    fact = _fact(spark)
    assert [r.id for r in top_k(fact, "amount", 2, ["id"]).collect()] == [2, 1]
    assert [r.id for r in sort_rows(fact, [F.col("amount").asc_nulls_first(), "id"]).collect()] == [5, 3, 4, 1, 2]
    tied = spark.createDataFrame([("c", 1, 5), ("c", 2, 5), ("c", 3, 4), ("d", 4, 1)], "g string, id int, v int")
    ranked = rank_within(tied, ["g"], "v", 1, "r")
    assert sorted(r.id for r in ranked.collect()) == [1, 2, 4]
    top = top_n_with_ties(tied, "v", 2, "r")
    assert sorted((r.id, r.r) for r in top.collect()) == [(1, 1), (2, 1)]
    top3 = top_n_with_ties(tied, "v", 3, "r")
    assert sorted((r.id, r.r) for r in top3.collect()) == [(1, 1), (2, 1), (3, 3)]
    shares = fact.groupBy("tag").agg(F.sum("amount").alias("s"))
    pct = {r.tag: r.p for r in shares.select("tag", share_of_total("s", fact, F.sum("amount")).alias("p")).collect()}
    assert abs(pct["a"] - 7.0 * 100 / 15.5) < 1e-9
