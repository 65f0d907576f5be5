"""Keeping one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedup_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str] | None = None) -> DataFrame:
    """Keep one whole row per key; null keys form one group.

    Without ``order_by`` the survivor is whichever row Spark meets first
    (``dropDuplicates``).  With it, the survivor is the row that is smallest in the order
    of the ``order_by`` columns (ascending, a null before any value), then of the
    remaining columns -- the same row on every run and cluster size.

    Either way this is one aggregation keyed on the key columns alone, with a map-side
    partial step: each input partition first keeps only its own smallest row per key,
    so a hot key -- such as the null-id group -- is cut down before the shuffle."""
    if not order_by:
        return df.dropDuplicates(list(keys))
    rest = [c for c in df.columns if c not in keys]
    order = [c for c in order_by if c in rest] + [c for c in rest if c not in order_by]
    row = F.struct(*[F.col(f"`{c}`").alias(c) for c in order])
    picked = df.groupBy(*keys).agg(F.min(row).alias("_row"))
    return picked.select(*[F.col(f"`{c}`") if c in keys else F.col(f"_row.`{c}`").alias(c) for c in df.columns])
