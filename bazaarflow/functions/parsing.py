"""Parsing money text, spreadsheet day serials and text dates.

Spark 4 runs with ANSI mode on, where a failed cast aborts the query.  Dirty exports are
the normal case here, so every parser returns null for text it cannot read; ``strict=True``
raises instead.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from bazaarflow.operators.columns import as_column

# Day 0 of spreadsheet day serials.
SERIAL_EPOCH = "1899-12-30"

# A plain decimal number, optionally signed, with outer white space.
_NUMBER = r"^[ \t\n\r\f]*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+))[ \t\n\r\f]*$"

# Guards for date formats: Spark's parser accepts longer years than the format shows.
_DATE_GUARDS = {"dd-MM-yyyy": r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$", "yyyy-MM-dd": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"}


def _fail_unless(ok: Column, value: Column, raw: Column, what: str) -> Column:
    return F.when(raw.isNull() | ok, value).otherwise(F.raise_error(F.concat(F.lit(f"cannot parse {what}: "), raw)))


def parse_currency(col: Column | str, symbols: str = "₹,", strict: bool = False) -> Column:
    """Rupee text to double: delete every character of ``symbols``, then read what is left
    as a decimal number ignoring outer white space.  Anything else (``' - '``, ``'(5.00)'``,
    ``'NA'``, empty) is null, or an error when ``strict``."""
    raw = as_column(col)
    stripped = F.regexp_replace(raw, "[" + re.escape(symbols) + "]", "")
    digits = F.regexp_extract(stripped, _NUMBER, 1)
    value = F.when(digits != "", digits.try_cast("double"))
    return _fail_unless(value.isNotNull(), value, raw, "amount") if strict else value


def to_amount(col: Column | str, strict: bool = False) -> Column:
    """Numeric or numeric text to double; unreadable text is null (error when strict)."""
    c = as_column(col)
    return c.cast("double") if strict else c.try_cast("double")


def serial_to_date(col: Column | str, epoch: str = SERIAL_EPOCH, strict: bool = False) -> Column:
    """Spreadsheet day serial to a date: ``epoch`` plus the serial's whole days, the
    fraction truncated toward zero.  Null stays null."""
    c = as_column(col)
    days = c.cast("double").cast("int") if strict else c.try_cast("double").try_cast("int")
    return F.date_add(F.lit(epoch).cast("date"), days)


def parse_date(col: Column | str, fmt: str = "dd-MM-yyyy", strict: bool = False) -> Column:
    """Text of exactly the form ``fmt`` that names a real calendar day becomes that date;
    anything else is null, or an error when ``strict``."""
    raw = as_column(col)
    guard = _DATE_GUARDS.get(fmt)
    parsed = F.try_to_date(raw, fmt)
    value = F.when(raw.rlike(guard), parsed) if guard else parsed
    return _fail_unless(value.isNotNull(), value, raw, "date") if strict else value


def parse_optional_date(
    col: Column | str, fmt: str = "dd-MM-yyyy", sentinel: str = "NA", strict: bool = False
) -> Column:
    """Like :func:`parse_date`, but text exactly equal to ``sentinel`` means no date."""
    raw = as_column(col)
    return F.when(raw == sentinel, F.lit(None).cast("date")).otherwise(parse_date(raw, fmt, strict))
