"""Answers follow the export files: replaced exports, and update files that grow."""

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaarflow.jobs import analytics, pipeline, updates
from bazaarflow.jobs.context import Pipeline, default_database
from bazaarflow.plans import models
from bazaarflow.sources.exports import read_csv
from bazaarflow.sources.parts import PartedTable
from bazaarflow.sources.tables import TableStore

EXPORTS = ["raw_customers", "raw_products", "raw_orders", "raw_payments", "raw_order_updates"]


@pytest.fixture
def raw_dir(tmp_path, small_dir):
    for name in EXPORTS:
        shutil.copyfile(f"{small_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
    return str(tmp_path)


def replace(spark, raw_dir, name, rows):
    rows.toPandas().to_parquet(f"{raw_dir}/{name}.parquet", coerce_timestamps="us", allow_truncated_timestamps=True)
    spark.catalog.refreshByPath(f"{raw_dir}/{name}.parquet")


def test_replaced_orders_change_analyses_and_merge(spark, raw_dir):
    pipeline.full_refresh(spark, raw_dir)
    updates.incremental_order_upsert(spark, raw_dir)
    assert Pipeline(spark, raw_dir).stored_silver_version("orders") is not None
    orders = spark.read.parquet(f"{raw_dir}/raw_orders.parquet")
    replace(spark, raw_dir, "raw_orders", orders.where("Order_ID % 2 = 0"))
    fresh = Pipeline(spark, raw_dir, use_stored=False).silver("orders")
    assert Pipeline(spark, raw_dir).stored_silver_version("orders") is None
    assert Pipeline(spark, raw_dir).stored_silver_version("products") is not None
    revenue = analytics.daily_revenue(spark, raw_dir)
    assert revenue.agg(F.sum("order_count")).first()[0] == fresh.count()
    merged = updates.incremental_order_upsert(spark, raw_dir).select("Order_ID")
    added = spark.read.parquet(f"{raw_dir}/raw_order_updates.parquet").select("Order_ID")
    assert merged.subtract(fresh.select("Order_ID")).subtract(added).isEmpty()


def test_lines_that_join_a_merged_file_later_are_merged(spark, raw_dir, small_dir):
    lines = spark.read.parquet(f"{small_dir}/raw_order_updates.parquet")
    late = F.datediff(F.to_date("received_at"), "batch_date") > 0
    assert not lines.where(late).isEmpty()
    whole = {tuple(r) for r in updates.incremental_order_upsert(spark, raw_dir, "whole_files").drop("processing_timestamp").collect()}
    replace(spark, raw_dir, "raw_order_updates", lines.where(~late))
    updates.incremental_order_upsert(spark, raw_dir, "growing_files")
    replace(spark, raw_dir, "raw_order_updates", lines)
    grown = updates.incremental_order_upsert(spark, raw_dir, "growing_files").drop("processing_timestamp")
    timeless = [c for c, kind in grown.dtypes if kind != "timestamp"]
    names = grown.columns
    keep = [names.index(c) for c in timeless]
    assert {tuple(r) for r in grown.select(*timeless).collect()} == {tuple(r[i] for i in keep) for r in whole}


def test_namespace_does_not_depend_on_the_working_directory(monkeypatch, tmp_path):
    before = default_database("s3a://bucket/exports")
    monkeypatch.chdir(tmp_path)
    assert default_database("s3a://bucket/exports/") == before


def test_csv_types_are_inferred_without_a_schema(spark, tmp_path):
    (tmp_path / "t.csv").write_text("id,price,name\n1,2.5,a\n2,3.0,b\n")
    assert [kind for _, kind in read_csv(spark, str(tmp_path / "t.csv")).dtypes] == ["int", "double", "string"]


def order_rows(spark, rows):
    schema = "Order_ID long, Customer_ID long, Product_ID long, Order_Date date, Quantity int, Total_Amount double, Order_Status string, Payment_Mode string"
    return spark.createDataFrame(rows, schema)


def test_later_orders_do_not_change_an_orders_history(spark):
    products = spark.createDataFrame([(7, "Toys", 10.0, 5)], "Product_ID long, Category string, Selling_Price double, Discount_Pct int")
    customers = spark.createDataFrame([(1, "Gold")], "Customer_ID long, Membership_label string")
    rows = [(k, 1, 7, dt.date(2024, 1, k), 1, 5.0, "Returned" if k < 3 else "Delivered", "UPI") for k in (1, 2, 3)]
    rows.append((9, None, 7, None, 1, 5.0, "Delivered", "UPI"))
    names = ["Order_ID", "log_prior_orders", "prior_return_rate"]
    early = models.order_return_features(order_rows(spark, rows[:2]), products, customers).select(*names).collect()
    full = {r[0]: r for r in models.order_return_features(order_rows(spark, rows), products, customers).select(*names).collect()}
    assert all(full[r[0]] == r for r in early)
    assert full[1][1] == 0 and full[3][2] == 1.0 and full[9][1] == 0


def test_a_merge_writes_the_rows_of_new_files_only(spark, raw_dir, small_dir):
    lines = spark.read.parquet(f"{small_dir}/raw_order_updates.parquet")
    newest = lines.agg(F.max("file_name")).first()[0]
    replace(spark, raw_dir, "raw_order_updates", lines.where(F.col("file_name") != newest))
    updates.incremental_order_upsert(spark, raw_dir, "one_more_file")
    replace(spark, raw_dir, "raw_order_updates", lines)
    merged = updates.incremental_order_upsert(spark, raw_dir, "one_more_file")
    added = PartedTable(TableStore(spark, "one_more_file"), updates.CHANGES, "batch", T.LongType()).read().where("batch = 2")
    assert {r[0] for r in added.select("_version_file_name").distinct().collect()} == {newest}
    assert merged.count() == updates.incremental_order_upsert(spark, small_dir, "all_files").count()
    assert updates.incremental_order_upsert(spark, raw_dir, "one_more_file").count() == merged.count()
