"""Named data-quality rules: drop or warn, counted in the same pass that writes a table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

DROP = "drop"
WARN = "warn"

METRICS_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("rule_name", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("passed_rows", T.LongType()),
        T.StructField("failed_rows", T.LongType()),
    ]
)


@dataclass(frozen=True)
class Rule:
    """A named predicate a row passes only when it evaluates to TRUE (null fails).
    ``action`` is ``drop`` (failing rows are removed) or ``warn`` (they stay)."""

    name: str
    predicate: str
    action: str = DROP

    def passes(self) -> Column:
        return F.coalesce(F.expr(self.predicate), F.lit(False))


def drop_invalid(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Remove rows failing any drop rule, as one filter over the conjunction."""
    cond = None
    for rule in rules:
        if rule.action == DROP:
            cond = rule.passes() if cond is None else cond & rule.passes()
    return df if cond is None else df.filter(cond)


def failed_rules(rules: Sequence[Rule], action: str = DROP) -> Column:
    """Sorted array of the names of the ``action`` rules a row fails (empty when none)."""
    names = [F.when(~r.passes(), F.lit(r.name)) for r in rules if r.action == action]
    return F.array_sort(F.array_compact(F.array(*names)))


def quality_report(df: DataFrame, rules: Sequence[Rule], table_name: str) -> DataFrame:
    """One row per rule with passing and failing row counts, in one aggregation pass."""
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(r.passes()).alias(f"_r{i}") for i, r in enumerate(rules)])
    entries = F.array(
        *[
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(r.name).alias("rule_name"),
                F.lit(r.action).alias("action"),
                F.col(f"_r{i}").alias("passed_rows"),
                (F.col("_rows") - F.col(f"_r{i}")).alias("failed_rows"),
            )
            for i, r in enumerate(rules)
        ]
    )
    return counts.select(F.inline(entries))


def observe_rules(df: DataFrame, rules: Sequence[Rule], name: str) -> tuple[DataFrame, Observation]:
    """Attach rule counters to ``df``; they are filled by the first action that runs it
    (the table write), so counting costs no extra pass."""
    obs = Observation(name)
    observed = df.observe(
        obs, F.count(F.lit(1)).alias("_rows"), *[F.count_if(r.passes()).alias(r.name) for r in rules]
    )
    return observed, obs


def observed_metrics(obs: Observation, rules: Sequence[Rule], table_name: str) -> list[tuple]:
    """Turn a filled observation into ``METRICS_SCHEMA`` rows."""
    values = obs.get
    rows = int(values["_rows"])
    return [(table_name, r.name, r.action, int(values[r.name]), rows - int(values[r.name])) for r in rules]
