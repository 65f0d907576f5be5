"""Business metrics: rounding, rates, days of stock cover and labels.

Money arrives as double.  Sums of doubles depend on the order rows are added in, which
varies with partitioning, so money totals are summed as decimals (exact for amounts
with up to six decimal places) and rounded half away from zero before turning back
into double.  The same report then gives the same cents on every run and cluster size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from bazaarflow.operators.columns import as_column

# Money is summed at this exact precision; 38 digits never overflow a sum of doubles.
MONEY_DECIMAL = "decimal(38,6)"

# Spend segments: (lower bound, exclusive; label), highest first, and the default label.
SPEND_SEGMENTS = ((500000, "HIGH VALUE"), (100000, "MID VALUE"))
SPEND_DEFAULT = "LOW VALUE"


def round_half_up(col: Column | str, scale: int = 2) -> Column:
    """Round half away from zero (Spark's ``round``, not banker's ``bround``)."""
    return F.round(as_column(col), scale)


def exact_sum(col: Column | str, scale: int | None = 2) -> Column:
    """Sum of a money column computed exactly in decimal; rounded to ``scale`` places
    (``None`` keeps six) and returned as double.  Nulls are skipped; all-null is null."""
    total = F.sum(as_column(col).cast(MONEY_DECIMAL))
    if scale is not None:
        total = F.round(total, scale)
    return total.cast("double")


def exact_mean(col: Column | str, scale: int = 2) -> Column:
    """Mean of a money column in decimal, rounded half away from zero, as double."""
    return F.round(F.avg(as_column(col).cast(MONEY_DECIMAL)), scale).cast("double")


def exact_ratio(total: Column | str, count: Column | str, scale: int = 2) -> Column:
    """A decimal ``total`` divided by a ``count`` (a mean), rounded half away from zero to
    ``scale`` places, as double; null when ``count`` is 0.  The division keeps 16
    decimal places, so the rounding sees the exact mean of cent amounts."""
    t = as_column(total).cast("decimal(28,6)")
    n = as_column(count).cast("decimal(20,0)")
    return F.round(F.when(n != 0, t / n), scale).cast("double")


def percent_of(part: Column | str, whole: Column | str, scale: int | None = 2) -> Column:
    """``part / whole * 100`` in double, rounded to ``scale``; null when ``whole`` is 0 or
    either side is null."""
    pct = F.try_divide(as_column(part).cast("double"), as_column(whole).cast("double")) * 100
    return pct if scale is None else F.round(pct, scale)


def days_of_cover(stock: Column | str, sold: Column | str, period_days: int = 365) -> Column:
    """Days the stock lasts at the rate ``sold`` units per ``period_days``, rounded to a
    whole number.  Null unless ``sold > 0``; negative stock gives negative days."""
    s = as_column(sold)
    return F.when(s > 0, F.round(as_column(stock) / (s / F.lit(period_days)), 0))


def spend_segment(
    col: Column | str, bands: Sequence[tuple[float, str]] = SPEND_SEGMENTS, default: str = SPEND_DEFAULT
) -> Column:
    """Label a spend by the first band whose (strict) lower bound it exceeds."""
    c = as_column(col)
    expr = None
    for bound, label in bands:
        cond = c > bound
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.lit(default) if expr is None else expr.otherwise(default)


def stock_risk_flag(stock: Column | str, reorder: Column | str) -> Column:
    """``AT RISK`` when stock is at or below the reorder level, else ``HEALTHY`` (also
    when either is null)."""
    return F.when(as_column(stock) <= as_column(reorder), "AT RISK").otherwise("HEALTHY")


def stock_status(stock: Column | str, reorder: Column | str, factor: float = 1.5) -> Column:
    """``CRITICAL`` at or below the reorder level, ``LOW`` at or below ``factor`` times
    it, else ``HEALTHY`` (also when either is null)."""
    s, r = as_column(stock), as_column(reorder)
    return F.when(s <= r, "CRITICAL").when(s <= r * factor, "LOW").otherwise("HEALTHY")
