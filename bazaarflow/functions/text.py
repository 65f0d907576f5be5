"""Text cleaning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from bazaarflow.operators.columns import as_column

# Device label rules: the first keyword the raw text contains (case-sensitive) decides.
DEVICE_LABELS = (("Mobile", "Mobile App"), ("Desktop", "Desktop Site"))
DEVICE_DEFAULT = "Unknown"


def trim_text(col: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces only.  Tabs, no-break spaces and case
    stay; a blank string becomes empty, not null."""
    return F.trim(as_column(col))


def label_by_keyword(
    col: Column | str,
    pairs: Sequence[tuple[str, str]] = DEVICE_LABELS,
    default: str = DEVICE_DEFAULT,
) -> Column:
    """Map free text to a label: the first ``(keyword, label)`` pair whose keyword the text
    contains wins; anything else, null included, gets ``default``."""
    c = as_column(col)
    expr = None
    for keyword, label in pairs:
        cond = c.contains(keyword)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.lit(default) if expr is None else expr.otherwise(default)
