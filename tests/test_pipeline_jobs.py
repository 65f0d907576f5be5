"""Stored-table jobs: full refresh, table check, daily run and the update merge."""

import pytest
from pyspark.sql import functions as F

from bazaarflow.jobs import pipeline, updates
from bazaarflow.jobs.context import ALL_TABLES, Pipeline
from bazaarflow.sources.tables import TableStore, read_table
from tests.sqlcheck import differences


def _counts(df):
    return {r[0]: r[1] for r in df.collect()}


def test_full_refresh_counts_match_queries_and_rerun(spark, small_dir):
    first = _counts(pipeline.full_refresh(spark, small_dir, database="refresh_test"))
    assert list(first) == ALL_TABLES
    p = Pipeline(spark, small_dir)
    assert first["bronze_orders"] == p.raw("raw_orders").count()
    assert first["silver_orders"] == p.silver("orders").count()
    assert first["gold_stock_risk"] == p.gold("gold_stock_risk").count()
    again = _counts(pipeline.full_refresh(spark, small_dir, database="refresh_test"))
    assert again == first
    assert _counts(pipeline.table_row_counts(spark, small_dir, database="refresh_test")) == first
    props = {r.key: r.value for r in spark.sql("SHOW TBLPROPERTIES refresh_test.silver_orders").collect()}
    assert props["quality"] == "silver"


def test_refreshed_silver_matches_reference_sql(spark, small_dir):
    pipeline.full_refresh(spark, small_dir, database="refresh_ref")
    for table in ["silver_orders", "silver_payments", "gold_revenue_by_category_city"]:
        assert differences(read_table(spark, table, "refresh_ref"), small_dir, table) is None


def test_table_row_counts_fails_on_missing_table(spark, small_dir):
    with pytest.raises(Exception):
        pipeline.table_row_counts(spark, small_dir, database="never_refreshed").collect()


def test_daily_run_stores_reports(spark, small_dir):
    out = _counts(pipeline.daily_refresh_and_reports(spark, small_dir, database="daily_test"))
    assert len(out) == 19
    stored = read_table(spark, "top_categories", "daily_test")
    assert stored.count() == out["top_categories"] <= 10


def test_upsert_matches_reference_sql_and_is_idempotent(spark, small_dir):
    first = updates.incremental_order_upsert(spark, small_dir, database="upsert_test")
    assert differences(first, small_dir, "incremental_order_upsert") is None
    rows = sorted(first.drop("_silver_processed_at").collect())
    again = updates.incremental_order_upsert(spark, small_dir, database="upsert_test")
    assert sorted(again.drop("_silver_processed_at").collect()) == rows


def test_upsert_restart_after_stop_reapplies_without_change(spark, small_dir):
    store = TableStore(spark, "upsert_restart")
    full = updates.incremental_order_upsert(spark, small_dir, database="upsert_restart")
    rows = sorted(full.drop("_silver_processed_at").collect())
    # A stop after the merged table was written but before the file log was extended:
    # publish an empty log, so every file looks unapplied.
    log = store.read(updates.APPLIED)
    store.write(log.limit(0), updates.APPLIED)
    rerun = updates.incremental_order_upsert(spark, small_dir, database="upsert_restart")
    assert sorted(rerun.drop("_silver_processed_at").collect()) == rows


def test_order_status_transitions_matches_reference_sql(spark, small_dir, odd_dir):
    for d in (small_dir, odd_dir):
        assert differences(updates.order_status_transitions(spark, d), d, "order_status_transitions") is None


def test_gold_refresh_after_updates(spark, small_dir):
    out = _counts(updates.gold_refresh_after_updates(spark, small_dir, database="gold_updates_test"))
    assert set(out) == {"gold_revenue_by_category_city", "gold_customer_performance", "gold_payment_analytics", "gold_stock_risk"}
    merged = updates.incremental_order_upsert(spark, small_dir, database="gold_updates_test")
    stored = read_table(spark, "gold_customer_performance", "gold_updates_test")
    assert stored.agg(F.sum("total_orders")).first()[0] == merged.count()


def test_analyses_read_stored_silver_with_same_results(spark, small_dir, tmp_path):
    from bazaarflow.jobs import analytics
    from bazaarflow.jobs.context import default_database

    before = sorted(analytics.daily_revenue(spark, small_dir).collect(), key=repr)
    pipeline.full_refresh(spark, small_dir)
    p = Pipeline(spark, small_dir)
    assert p.stored_silver_version("orders") is not None
    after = sorted(analytics.daily_revenue(spark, small_dir).collect(), key=repr)
    assert after == before
    # A stored table written under another silver layout is not trusted.
    store = TableStore(spark, default_database(small_dir))
    store.write(store.read("silver_orders").limit(1), "silver_orders", "", {"quality": "silver", "layout": "older"})
    assert Pipeline(spark, small_dir).stored_silver_version("orders") is None
    assert sorted(analytics.daily_revenue(spark, small_dir).collect(), key=repr) == before


def test_expectation_metrics_counted_while_writing_silver(spark, small_dir, odd_dir):
    for d in (small_dir, odd_dir):
        counted = pipeline.expectation_metrics(spark, d, database="expectations_test")
        assert differences(counted, d, "expectation_metrics") is None
        stored = read_table(spark, "silver_orders", "expectations_test")
        assert stored.count() == Pipeline(spark, d, use_stored=False).silver("orders").count()
