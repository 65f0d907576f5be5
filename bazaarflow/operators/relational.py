"""Joins, aggregations, sorts and top-k."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def lookup_join(fact: DataFrame, dim: DataFrame, key: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Left-join dimension attributes onto a fact table by ``key``.  The dimension must be
    unique on ``key``, so no fact row is added or lost; unmatched rows get nulls.  Only
    ``columns`` of the dimension are carried (all non-clashing ones by default).

    The join strategy is left to Spark: it broadcasts the dimension only when its
    measured size is under ``spark.sql.autoBroadcastJoinThreshold`` (and AQE re-checks
    with runtime sizes); otherwise it shuffles, splitting skewed fact keys."""
    if columns is None:
        columns = [c for c in dim.columns if c != key and c not in fact.columns]
    return fact.join(dim.select(key, *columns), on=key, how="left")


def star_join(fact: DataFrame, dims: Sequence[tuple[DataFrame, str, Sequence[str]]]) -> DataFrame:
    """Chain :func:`lookup_join` over ``(dimension, key, columns)`` triples."""
    out = fact
    for dim, key, columns in dims:
        out = lookup_join(out, dim, key, columns)
    return out


def join_keep_left(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join where columns both sides share (other than ``key``) keep the left value."""
    keep = [c for c in right.columns if c == key or c not in left.columns]
    return left.join(right.select(*keep), on=key, how="left")


def join_aggregate(dim: DataFrame, fact: DataFrame, key: str, aggs: Sequence[Column]) -> DataFrame:
    """Aggregate ``fact`` per ``key`` first, then attach the totals to every ``dim`` row.
    Aggregating before the join shrinks the fact side to one row per key (with a
    map-side partial aggregate), so a hot key never reaches the join."""
    return dim.join(fact.groupBy(key).agg(*aggs), on=key, how="left")


def total_by_attributes(
    fact: DataFrame, lookups: Sequence[tuple[DataFrame, str, str]], totals: Mapping[str, Column], keep: Sequence[str] = ()
) -> DataFrame:
    """Sums of ``totals`` per attribute of each ``(dimension, key, attribute)`` in ``lookups``
    and per column of ``keep``.

    Facts are summed per key before each join and again after it, so a join meets one row
    per combination of what is left: a hot customer or product shrinks to few rows however
    many facts it has."""
    groups = [*keep, *[key for _, key, _ in lookups]]
    out = fact.groupBy(*groups).agg(*[F.sum(value).alias(name) for name, value in totals.items()])
    for dim, key, attribute in lookups:
        groups[groups.index(key)] = attribute
        out = lookup_join(out, dim, key, [attribute]).groupBy(*groups).agg(*[F.sum(name).alias(name) for name in totals])
    return out


def group_metrics(df: DataFrame, keys: Sequence[str], measures: Mapping[str, Column]) -> DataFrame:
    """Group by ``keys`` (nulls form groups) and compute named measures."""
    return df.groupBy(*keys).agg(*[m.alias(name) for name, m in measures.items()])


def conditional_counts(df: DataFrame, keys: Sequence[str], conditions: Mapping[str, Column]) -> DataFrame:
    """Per group, the number of rows meeting each condition (0, never null)."""
    return df.groupBy(*keys).agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(n) for n, c in conditions.items()])


def distinct_count(df: DataFrame, keys: Sequence[str], column: str, name: str = "distinct_count") -> DataFrame:
    """Exact number of distinct non-null ``column`` values per group."""
    return df.groupBy(*keys).agg(F.count_distinct(column).alias(name))


def reaggregate(
    df: DataFrame,
    keys: Sequence[str],
    sums: Mapping[str, str] | None = None,
    means: Mapping[str, str] | None = None,
    counts: Mapping[str, str] | None = None,
    scale: int = 2,
) -> DataFrame:
    """Coarsen a summary table in one aggregation: output ``name`` = sum of a money column
    (``sums``), sum of a count column (``counts``, bigint), or the unweighted mean of a
    money column rounded to ``scale`` (``means``).  The money inputs are already rounded
    to cents, so they are added exactly as decimals.  Outputs follow ``keys`` in the order
    sums, counts, means."""
    aggs = []
    for name, col in (sums or {}).items():
        aggs.append(F.sum(F.col(col).cast("decimal(38,2)")).cast("double").alias(name))
    for name, col in (counts or {}).items():
        aggs.append(F.sum(col).cast("bigint").alias(name))
    for name, col in (means or {}).items():
        aggs.append(F.round(F.avg(F.col(col).cast("decimal(38,2)")), scale).cast("double").alias(name))
    return df.groupBy(*keys).agg(*aggs)


def top_k(df: DataFrame, by: str, k: int = 10, tie_keys: Sequence[str] = (), within: Sequence[str] = ()) -> DataFrame:
    """The ``k`` rows with the largest ``by``; ties broken by ``tie_keys`` ascending,
    nulls last.  With ``within``, the best ``k`` of each of its groups.

    Each partition keeps its own best ``k`` (``TakeOrderedAndProject``, or a window group
    limit before the shuffle) and only those meet at the end."""
    order = [F.col(by).desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in tie_keys]]
    if within:
        place = F.row_number().over(Window.partitionBy(*within).orderBy(*order))
        return df.withColumn("_place", place).filter(F.col("_place") <= k).drop("_place")
    return df.orderBy(*order).limit(k)


def sort_rows(df: DataFrame, by: Sequence[str | Column]) -> DataFrame:
    """Full sort (range-partitioned, so it scales); strings sort ascending."""
    return df.orderBy(*by)


def row_count(df: DataFrame, name: str = "row_count") -> DataFrame:
    """One-row frame with the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(name))


def rank_within(df: DataFrame, partition: Sequence[str], by: str, max_rank: int, name: str = "rank") -> DataFrame:
    """Rows whose competition rank (1 + rows of the partition with strictly larger
    ``by``) is at most ``max_rank``; ties share a rank and are all kept.  Spark inserts a
    partial window group limit before the shuffle, so each partition sends at most its
    own top ranks per group, however large a group is."""
    w = Window.partitionBy(*partition).orderBy(F.col(by).desc())
    return df.withColumn(name, F.rank().over(w)).filter(F.col(name) <= max_rank)


def top_n_with_ties(df: DataFrame, by: str, n: int, name: str = "rank") -> DataFrame:
    """Rows ranked at most ``n`` by ``by`` descending over the whole frame, ties kept,
    with their competition rank -- without funnelling all rows through one window task.

    A distributed top-``n`` (a scalar subquery) finds the ``n``-th largest value; rows at
    or above it are kept.  At most ``n - 1`` rows lie strictly above it, so the kept rows
    hold at most ``n`` distinct values; ranks are computed over those few values and
    joined back by broadcast, whose size is bounded by ``n``."""
    threshold = df.select(by).orderBy(F.col(by).desc()).limit(n).agg(F.min(by)).scalar()
    kept = df.filter(F.col(by) >= threshold)
    values = kept.groupBy(by).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy(F.col(by).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = values.select(by, (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int").alias(name))
    return kept.join(F.broadcast(ranks), on=by, how="inner")


def share_of_total(value: Column | str, df: DataFrame, total: Column, scale: int | None = None) -> Column:
    """``value * 100 / total`` where ``total`` is an aggregate over all of ``df``, computed
    once as a scalar subquery (no join, no window over all rows)."""
    v = F.col(value) if isinstance(value, str) else value
    pct = F.try_divide(v.cast("double") * 100, df.agg(total).scalar().cast("double"))
    return pct if scale is None else F.round(pct, scale)
