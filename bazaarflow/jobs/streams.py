"""Streaming jobs over the update lines of one raw folder.

Each job first brings the export's new lines to its landing folder, then runs its
stream with an available-now trigger -- it processes every line that has landed, then
stops -- and returns the resulting table.  Run on a schedule (or with
a processing-time trigger) the same queries follow the folder continuously; their
checkpoints live under the shared checkpoint folder, in the pipeline's namespace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaarflow.jobs.context import default_database
from bazaarflow.session import checkpoint_root
from bazaarflow.sources.exports import read_raw
from bazaarflow.sources.tables import TableStore
from bazaarflow.streaming import order_updates

# Layout of the streams' sinks and state; a new layout starts from fresh checkpoints
# instead of resuming state written in an older one.
LAYOUT = "v2"


def _setup(spark: SparkSession, raw_dir: str, name: str) -> tuple[TableStore, str, DataFrame]:
    database = default_database(raw_dir)
    store = TableStore(spark, database)
    checkpoint = f"{checkpoint_root(spark)}/{database}/{name}_{LAYOUT}"
    landing = f"{store.root}/streams/{name}_landing_{LAYOUT}"  # each job has its own, so jobs may run at once
    order_updates.land_new_lines(read_raw(spark, raw_dir, "raw_order_updates"), landing)
    stream = order_updates.read_update_stream(spark, landing)
    return store, checkpoint, stream


def streaming_order_ingest(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Ingest update lines into a cleaned, validated change table, exactly once each."""
    store, checkpoint, stream = _setup(spark, raw_dir, "order_changes")
    sink = f"{store.root}/streams/order_changes_{LAYOUT}"
    order_updates.start_ingest(stream, sink, checkpoint).awaitTermination()
    return order_updates.read_change_table(spark, sink)


def streaming_order_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Current row per order from the update stream, the newest file line winning."""
    store, checkpoint, stream = _setup(spark, raw_dir, "order_state")
    table = f"order_state_{LAYOUT}"
    order_updates.start_order_state(stream, store, table, checkpoint).awaitTermination()
    return order_updates.order_state(store, table).read().select(*order_updates.STATE_COLUMNS)


def streaming_daily_status_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Running line counts, distinct orders and amounts per file day and status."""
    store, checkpoint, stream = _setup(spark, raw_dir, "daily_status_counts")
    table = f"daily_status_counts_{LAYOUT}"
    for query in order_updates.start_daily_status_counts(stream, store, table, checkpoint):
        query.awaitTermination()
    return order_updates.daily_status_counts(store, table)
