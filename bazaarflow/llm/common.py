"""What several operators share: tables, intermediate results and labelled rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarflow.session import settle

__all__ = ["as_one_column", "labelled_rows", "read_table", "settle"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def as_one_column(docs: DataFrame) -> DataFrame:
    """``row, doc_id, text``: each document's own columns as the struct ``row``, so that columns
    added beside it can't clash with them."""
    return docs.select(F.struct("*").alias("row"), "doc_id", "text")


def labelled_rows(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """``doc_id, text, quality, toxic`` of at most ``limit`` labelled documents.

    The ids with the smallest hashes are taken, so the choice is the same on every run.
    ``limit`` bounds the broadcast side.  Conflicting labels count as the worst of them;
    of documents that share an id, all rows are returned.
    """
    chosen = (
        labels.where("doc_id is not null and quality is not null and toxic is not null")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
