"""Column-level helpers.  Each returns a ``Column`` built from native Spark expressions,
so it stays inside whole-stage code generation."""

from bazaarflow.functions.metrics import (
    days_of_cover,
    exact_mean,
    exact_sum,
    percent_of,
    round_half_up,
    spend_segment,
    stock_risk_flag,
    stock_status,
)
from bazaarflow.functions.parsing import (
    parse_currency,
    parse_date,
    parse_optional_date,
    serial_to_date,
    to_amount,
)
from bazaarflow.functions.text import label_by_keyword, trim_text

__all__ = [
    "days_of_cover",
    "exact_mean",
    "exact_sum",
    "label_by_keyword",
    "parse_currency",
    "parse_date",
    "parse_optional_date",
    "percent_of",
    "round_half_up",
    "serial_to_date",
    "spend_segment",
    "stock_risk_flag",
    "stock_status",
    "to_amount",
    "trim_text",
]
