"""Streaming ingestion and state of the daily order update lines.

A file stream never reads a path twice, so an export that is rewritten as it grows can't be
followed directly.  :func:`land_new_lines` therefore copies the lines that are new in it to a
landing folder, as files of their own, and the streams read that folder.  Every query keeps
its progress in a checkpoint in the shared checkpoint folder, so a stopped query resumes
where it left off.

* :func:`start_ingest` appends every line passing the order drop rules, cleaned, to a
  Parquet change table.  The file sink commits each micro-batch through its own log, so
  with the checkpoint each line lands exactly once across restarts.
* :func:`start_order_state` keeps one current row per order: each micro-batch adds its
  newest line per order to a change log, and a reader takes the line with the greatest
  (batch_date, file_name, line_no).  A maximum is idempotent, so a micro-batch replayed
  after a failure changes nothing, and a late line never replaces a newer one.
* :func:`start_daily_status_counts` keeps running line counts and amounts per (file day,
  status), a small state that no line is too late for, and the distinct orders per (file
  day, status) in a table with one part per file day, of which only the days that a
  micro-batch touches are written.  Replays are harmless in both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bazaarflow.operators.columns import rename_columns
from bazaarflow.plans.bronze import ORDER_RENAMES
from bazaarflow.functions.text import trim_text
from bazaarflow.plans.silver import clean_order_lines, order_line_passes
from bazaarflow.plans.updates import LINE_COLUMNS, ORDER_COLUMNS
from bazaarflow.schemas import RAW_ORDER_UPDATES
from bazaarflow.session import path_exists
from bazaarflow.sources.parts import ChangeLog, PartedTable
from bazaarflow.sources.tables import TableStore

STATE_COLUMNS = ["Order_ID", *LINE_COLUMNS, *[c for c in ORDER_COLUMNS if c != "Order_ID"]]


def read_update_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Update lines as a stream from a landing folder, or file pattern, of Parquet files."""
    reader = spark.readStream.schema(RAW_ORDER_UPDATES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def land_new_lines(lines: DataFrame, landing: str) -> None:
    """Append those of ``lines`` to the landing folder that it doesn't hold yet.

    (``file_name``, ``line_no``) identifies a line.  Only update files that have grown since
    are compared line by line.  A stop part-way is harmless: what has landed is known by its
    lines, and the next run brings the rest."""
    if not path_exists(lines.sparkSession, landing):
        lines.write.parquet(landing)
        return
    landed = lines.sparkSession.read.schema(RAW_ORDER_UPDATES).parquet(landing)
    count = F.count(F.lit(1)).alias("n")
    grown = lines.groupBy("file_name").agg(count).join(landed.groupBy("file_name").agg(count), ["file_name", "n"], "left_anti").select("file_name")
    new = lines.join(grown, "file_name", "left_semi").join(landed.select("file_name", "line_no"), ["file_name", "line_no"], "left_anti")
    if not new.isEmpty():
        new.select(*RAW_ORDER_UPDATES.names).write.mode("append").parquet(landing)


def clean_passing_lines(lines: DataFrame) -> DataFrame:
    """Lines cleaned as silver cleans an order line; failing lines removed."""
    cleaned = clean_order_lines(rename_columns(lines, ORDER_RENAMES))
    return cleaned.filter(order_line_passes()).select(*LINE_COLUMNS, *ORDER_COLUMNS)


def start_ingest(stream: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Append cleaned, passing lines to a Parquet change table partitioned by file day."""
    return (
        clean_passing_lines(stream)
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .partitionBy("batch_date")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def read_change_table(spark: SparkSession, sink: str) -> DataFrame:
    """The committed lines of the change table, in its column order."""
    return spark.read.parquet(sink).select(*LINE_COLUMNS, *ORDER_COLUMNS)


def newest_per_order(lines: DataFrame) -> DataFrame:
    """Per Order_ID, the row with the greatest (batch_date, file_name, line_no).  An
    aggregate with a map-side partial step: an order with many lines is reduced before
    the shuffle."""
    version = F.struct(*[F.col(c) for c in ("batch_date", "file_name", "line_no")])
    row = F.struct(*[F.col(c) for c in STATE_COLUMNS if c != "Order_ID"])
    newest = lines.groupBy("Order_ID").agg(F.max_by(row, version).alias("r"))
    return newest.select("Order_ID", "r.*")


def order_state(store: TableStore, table: str) -> ChangeLog:
    """The log behind the current rows; ``read()`` gives one row per order."""
    return ChangeLog(store, table, newest_per_order)


def start_order_state(stream: DataFrame, store: TableStore, table: str, checkpoint: str) -> StreamingQuery:
    """Keep ``table`` in ``store`` as the current row per order."""
    state = order_state(store, table)

    def merge(batch: DataFrame, batch_id: int) -> None:
        state.add(clean_passing_lines(batch).select(*STATE_COLUMNS), batch_id)

    return (
        stream.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def _upsert_by_key(store: TableStore, table: str, rows: DataFrame, keys: list[str], batch_id: int) -> None:
    """Replace the rows of ``table`` whose keys appear in ``rows`` (nulls equal)."""
    if store.exists(table):
        old = store.read(table)
        cond = [old[k].eqNullSafe(rows[k]) for k in keys]
        rows = old.join(rows.select(*keys), cond, "left_anti").unionByName(rows)
    store.write(rows, table, "Running per-day status counts from the update stream",
                {"quality": "silver", "stream.batch": str(batch_id)})


def start_daily_status_counts(
    stream: DataFrame, store: TableStore, table: str, checkpoint: str
) -> tuple[StreamingQuery, StreamingQuery]:
    """Running lines and amounts per (file day, status) in ``<table>_lines`` and distinct
    orders per (file day, status) in ``<table>_orders``; read them with
    :func:`daily_status_counts`."""
    keys = ["batch_date", "Order_Status"]
    lines = stream.select("batch_date", trim_text("Order_Status").alias("Order_Status"), "Order_ID", "Total_Amount")

    totals = lines.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(F.col("Total_Amount").cast("decimal(38,6)")).alias("total_amount"),
    )

    def upsert_totals(batch: DataFrame, batch_id: int) -> None:
        _upsert_by_key(store, f"{table}_lines", batch, keys, batch_id)

    seen = PartedTable(store, f"{table}_seen", "batch_date")

    def add_orders(batch: DataFrame, batch_id: int) -> None:
        new = batch.filter("Order_ID is not null").select(*keys, "Order_ID").distinct()
        days = [row[0] for row in new.select("batch_date").distinct().collect()]
        if not days:
            return
        known = seen.read(new.schema).filter(F.col("batch_date").isin(days))
        seen.replace(known.unionByName(new).distinct(), days)
        counts = seen.read().filter(F.col("batch_date").isin(days)).groupBy(*keys).agg(F.count(F.lit(1)).alias("order_count"))
        _upsert_by_key(store, f"{table}_orders", counts, keys, batch_id)

    q1 = (
        totals.writeStream.foreachBatch(upsert_totals)
        .outputMode("update")
        .option("checkpointLocation", checkpoint + "/lines")
        .trigger(availableNow=True)
        .start()
    )
    q2 = (
        lines.writeStream.foreachBatch(add_orders)
        .option("checkpointLocation", checkpoint + "/orders")
        .trigger(availableNow=True)
        .start()
    )
    return q1, q2


def daily_status_counts(store: TableStore, table: str) -> DataFrame:
    """Lines, distinct orders and amount per (file day, status) so far."""
    keys = ["batch_date", "Order_Status"]
    totals = store.read(f"{table}_lines")
    if store.exists(f"{table}_orders"):
        orders = store.read(f"{table}_orders")
        cond = [totals[k].eqNullSafe(orders[k]) for k in keys]
        joined = totals.join(orders, cond, "left").select(
            totals["batch_date"], totals["Order_Status"], "line_count", "order_count", "total_amount"
        )
    else:
        joined = totals.withColumn("order_count", F.lit(None).cast("bigint"))
    return joined.select(
        "batch_date",
        "Order_Status",
        F.col("line_count").cast("bigint"),
        F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
        F.col("total_amount").cast("double").alias("total_amount"),
    )


__all__ = [
    "clean_passing_lines",
    "daily_status_counts",
    "land_new_lines",
    "newest_per_order",
    "order_state",
    "read_change_table",
    "read_update_stream",
    "start_daily_status_counts",
    "start_ingest",
    "start_order_state",
]
