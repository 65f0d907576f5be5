"""Stored pipeline tables with atomic replacement.

Plain Parquet has no transactions: overwriting a table in place deletes the old files
before the new ones exist, so a reader, or a rerun after a crash, can meet half a table.
Each write therefore goes to a fresh version folder, and only after Spark has committed
every file is the version published, by appending one record to the namespace's
manifest (a small JSON log: one folder holding one record per committed write).  Readers resolve a table
name through the manifest to its newest published version, so they see either the
previous complete version or the new complete one.  Unpublished folders left by a
stopped run are never read, and rerunning simply writes a new version.

Every published table is also registered in the session catalog under
``<database>.<name>`` with its comment and properties, so SQL can use the names.
Older versions are left in place for a retention job to remove.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaarflow.session import path_exists, warehouse_root

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("comment", T.StringType()),
        T.StructField("properties", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)


def _quote(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


def new_version() -> str:
    now = dt.datetime.now(dt.timezone.utc)
    return now.strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


class TableStore:
    """Tables of one pipeline namespace, stored under ``<root>/<database>``."""

    def __init__(self, spark: SparkSession, database: str, root: str | None = None):
        self.spark = spark
        self.database = database
        self.root = (root or warehouse_root(spark)).rstrip("/") + f"/{database}"
        self.manifest_path = self.root + "/_manifest"
        # Commits made through this store, so its own writes are read back without
        # listing the manifest again.
        self._committed: dict[str, dict] = {}

    # -- writing ---------------------------------------------------------------------
    def write(
        self,
        df: DataFrame,
        name: str,
        comment: str = "",
        properties: dict | None = None,
        partition_by: list[str] | None = None,
    ) -> DataFrame:
        """Write ``df`` as a new version of table ``name``, publish it, and return the
        stored table (read back, so later steps start from the stored data)."""
        version = new_version()
        location = f"{self.root}/{name}/{version}"
        rows = Observation(f"rows_{name}_{version}")
        writer = df.observe(rows, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(location)
        stored = self.spark.read.parquet(location)
        self._publish(name, version, location, int(rows.get["rows"]), comment, properties or {})
        self._register(name, location, comment, properties or {})
        return stored

    def _publish(self, name, version, location, row_count, comment, properties) -> None:
        record = (name, version, location, row_count, comment, json.dumps(properties, sort_keys=True),
                  dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
        # One folder per table and commit: concurrent writers never share an output
        # committer, and a table's versions are listed without reading other tables'.
        self.spark.createDataFrame([record], MANIFEST_SCHEMA).coalesce(1).write.mode("errorifexists").json(
            f"{self.manifest_path}/{name}/{version}"
        )
        self._committed[name] = dict(zip(MANIFEST_SCHEMA.names, record))

    def _register(self, name: str, location: str, comment: str, properties: dict) -> None:
        """Point ``<database>.<name>`` at the new version.  The name is a view over the version's
        files, replaced in one step, so a reader always finds it, also when columns change."""
        spark = self.spark
        props = {**properties, "pipeline.version": location.rsplit("/", 1)[-1], "comment": comment}
        rendered = ", ".join(f"'{k}' = '{_quote(str(v))}'" for k, v in props.items())
        if not spark.catalog.databaseExists(self.database):
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")
        elif spark.catalog.tableExists(f"{self.database}.{name}") and spark.catalog.getTable(f"{self.database}.{name}").tableType != "VIEW":
            spark.sql(f"DROP TABLE `{self.database}`.`{name}`")  # a name kept by an older release
        spark.sql(
            f"CREATE OR REPLACE VIEW `{self.database}`.`{name}` COMMENT '{_quote(comment)}' TBLPROPERTIES ({rendered}) "
            f"AS SELECT * FROM parquet.`{location}`"
        )

    # -- reading ---------------------------------------------------------------------
    def _published(self, name: str) -> dict | None:
        """The newest manifest record of ``name``, or None."""
        records = f"{self.manifest_path}/{name}/*"
        if not path_exists(self.spark, records):
            return None
        manifest = self.spark.read.schema(MANIFEST_SCHEMA).json(records)
        newest = manifest.agg(F.max_by(F.struct(*MANIFEST_SCHEMA.names), "version").alias("m")).first()
        return None if newest is None or newest["m"] is None else newest["m"].asDict()

    def _record(self, name: str) -> dict | None:
        if name not in self._committed:
            record = self._published(name)
            if record is None:
                return None
            self._committed[name] = record
        return self._committed[name]

    def exists(self, name: str) -> bool:
        return self._record(name) is not None

    def entry(self, name: str) -> dict:
        record = self._record(name)
        if record is None:
            raise LookupError(f"table {self.database}.{name} has never been stored")
        return record

    def read(self, name: str) -> DataFrame:
        """The newest published version of ``name``; an error when it was never stored."""
        return self.spark.read.parquet(self.entry(name)["location"])

    def version(self, name: str) -> str:
        return self.entry(name)["version"]


def count_rows(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count)`` for named frames, counted in a single job: the frames
    are tagged, unioned and counted together, so nothing loops on the driver."""
    tagged = [df.select(F.lit(name).alias("table_name")) for name, df in tables.items()]
    union = tagged[0]
    for t in tagged[1:]:
        union = union.unionByName(t)
    counts = union.groupBy("table_name").agg(F.count(F.lit(1)).alias("row_count"))
    order = spark.createDataFrame([(n, i) for i, n in enumerate(tables)], "table_name string, _pos int")
    return (
        order.join(counts, "table_name", "left")
        .select("table_name", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"), "_pos")
        .orderBy("_pos")
        .drop("_pos")
    )


def read_table(spark: SparkSession, name: str, database: str | None = None, root: str | None = None) -> DataFrame:
    """Read a stored table by short or qualified name: through the session catalog when it
    knows the name, else through the namespace manifest."""
    if "." in name and database is None:
        database, name = name.split(".", 1)
    qualified = f"{database}.{name}" if database else name
    if spark.catalog.tableExists(qualified):
        return spark.table(qualified)
    if database is None:
        raise LookupError(f"table {name} not found")
    return TableStore(spark, database, root).read(name)


def sql_in_namespace(spark: SparkSession, database: str, query: str) -> DataFrame:
    """Run SQL with ``database`` as the current namespace, restoring the previous one."""
    previous = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    try:
        return spark.sql(query)
    finally:
        spark.catalog.setCurrentDatabase(previous)


def save_table(
    df: DataFrame,
    name: str,
    database: str,
    comment: str = "",
    properties: dict | None = None,
    root: str | None = None,
) -> DataFrame:
    """Store ``df`` as table ``<database>.<name>`` with a comment and properties,
    replacing any earlier version atomically; returns the stored rows."""
    return TableStore(df.sparkSession, database, root).write(df, name, comment, properties)
