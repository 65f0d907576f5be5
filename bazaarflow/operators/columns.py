"""Column-set operators: renames, drops, projections and layer audit columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Audit timestamp column of each layer.
LAYER_TIMESTAMPS = {"bronze": "_ingested_at", "silver": "_silver_processed_at", "gold": "_gold_processed_at"}
AUDIT_COLUMNS = (*LAYER_TIMESTAMPS.values(), "_pipeline_layer")


def as_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by an old -> new mapping; names the frame lacks are ignored."""
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop columns by name; names the frame lacks are ignored."""
    return df.drop(*[n for n in names if n in df.columns])


def stamp_layer(df: DataFrame, layer: str, at: Column | None = None) -> DataFrame:
    """Replace any earlier audit columns by this layer's: its timestamp column, then
    ``_pipeline_layer``.  ``at`` defaults to the query's current timestamp, which is one
    value for all rows of a query."""
    stamped = drop_columns(df, AUDIT_COLUMNS)
    stamp = F.current_timestamp() if at is None else at.cast("timestamp")
    return stamped.withColumns({LAYER_TIMESTAMPS[layer]: stamp, "_pipeline_layer": F.lit(layer)})


def project(df: DataFrame, columns: Iterable[str | Column]) -> DataFrame:
    """Keep the listed columns in order."""
    return df.select(*columns)


def filter_rows(df: DataFrame, column: str, value) -> DataFrame:
    """Keep rows whose ``column`` equals the literal ``value``."""
    return df.filter(F.col(column) == F.lit(value))
