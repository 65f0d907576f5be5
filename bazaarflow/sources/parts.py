"""Stored tables in parts, such as one per day, each replaced on its own.

A write puts one or more parts into a new version folder and then publishes them with a
single record file that names them.  A reader takes for every part the newest version
published for it.  So writing a part again replaces that part alone, others are never
touched, and a run that stops half-way leaves every part as it was.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaarflow.session import path_exists
from bazaarflow.sources.tables import TableStore, new_version


class PartedTable:
    """The table ``name`` of ``store``, with one part per value of ``column``."""

    def __init__(self, store: TableStore, name: str, column: str, kind: T.DataType | None = None):
        self.spark = store.spark
        self.column = column
        self.folder = f"{store.root}/{name}"
        self.records = f"{store.manifest_path}/{name}"
        self.record_schema = T.StructType([T.StructField(column, kind or T.DateType()), T.StructField("version", T.StringType())])

    def replace(self, rows: DataFrame, parts: Sequence) -> None:
        """Store ``rows`` as ``parts``; a part without rows becomes empty."""
        version = new_version()
        rows.filter(F.col(self.column).isin(list(parts))).write.partitionBy(self.column).parquet(f"{self.folder}/version={version}")
        published = self.spark.createDataFrame([(part, version) for part in parts], self.record_schema)
        published.coalesce(1).write.json(f"{self.records}/{version}")

    def parts(self) -> DataFrame:
        """The stored parts and the version that holds each; one small row per part."""
        if not path_exists(self.spark, f"{self.records}/*"):
            return self.spark.createDataFrame([], self.record_schema)
        records = self.spark.read.schema(self.record_schema).json(f"{self.records}/*")
        return records.groupBy(self.column).agg(F.max("version").alias("version"))

    def read(self, schema: T.StructType | None = None) -> DataFrame:
        """All stored parts, the part's column first.  When none was ever stored this is an
        error, or an empty table if its ``schema`` is given."""
        if schema is not None and self.parts().isEmpty():
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.option("basePath", self.folder).parquet(f"{self.folder}/version=*")
        current = rows.join(F.broadcast(self.parts()), [self.column, "version"], "left_semi")
        return current.select(self.column, *[c for c in rows.columns if c not in (self.column, "version")])


class ChangeLog:
    """Rows that arrive in batches, of which a reader wants the latest per key.

    A batch is one part, so adding it writes its own rows only, and adding it twice changes
    nothing.  Every ``FOLD_AFTER`` parts are folded into one that holds the latest rows."""

    FOLD_AFTER = 50

    def __init__(self, store: TableStore, name: str, latest):
        self.table = PartedTable(store, name, "batch", T.LongType())
        self.latest = latest  # function from rows to the latest of each key

    def add(self, rows: DataFrame, batch: int) -> None:
        self.table.replace(self.latest(rows).withColumn("batch", F.lit(batch).cast("long")), [batch])
        filled = [row["batch"] for row in self._filled().collect()]
        if len(filled) >= self.FOLD_AFTER:
            self.table.replace(self.read().withColumn("batch", F.lit(min(filled)).cast("long")), filled)

    def _filled(self) -> DataFrame:
        return self.table.read().select("batch").distinct()

    def next_batch(self) -> int:
        return (self.table.parts().agg(F.max("batch")).first()[0] or 0) + 1

    def read(self, schema: T.StructType | None = None) -> DataFrame:
        whole = None if schema is None else T.StructType([T.StructField("batch", T.LongType()), *schema.fields])
        return self.latest(self.table.read(whole).drop("batch"))
