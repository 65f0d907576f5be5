"""Reusable DataFrame operators."""

from bazaarflow.operators.columns import (
    AUDIT_COLUMNS,
    drop_columns,
    filter_rows,
    project,
    rename_columns,
    stamp_layer,
)
from bazaarflow.operators.dedup import dedup_by_key
from bazaarflow.operators.quality import Rule, drop_invalid, failed_rules, observe_rules, quality_report
from bazaarflow.operators.relational import (
    conditional_counts,
    distinct_count,
    group_metrics,
    join_aggregate,
    join_keep_left,
    lookup_join,
    rank_within,
    reaggregate,
    row_count,
    sort_rows,
    star_join,
    top_k,
    total_by_attributes,
    top_n_with_ties,
)

__all__ = [
    "AUDIT_COLUMNS",
    "Rule",
    "conditional_counts",
    "dedup_by_key",
    "distinct_count",
    "drop_columns",
    "drop_invalid",
    "failed_rules",
    "filter_rows",
    "group_metrics",
    "join_aggregate",
    "join_keep_left",
    "lookup_join",
    "observe_rules",
    "project",
    "quality_report",
    "rank_within",
    "reaggregate",
    "rename_columns",
    "row_count",
    "sort_rows",
    "stamp_layer",
    "star_join",
    "top_k",
    "total_by_attributes",
    "top_n_with_ties",
]
