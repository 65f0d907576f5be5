"""Compare a Spark result with the reference SQL of the same query, run by DuckDB over
the same raw exports."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from bazaarflow.plans import sql as reference_sql
from bazaarflow.schemas import RAW_EXPORTS

AUDIT_TIMES = ("_ingested_at", "_silver_processed_at", "_gold_processed_at")


def run_reference(raw_dir: str, name: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for table in RAW_EXPORTS:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{raw_dir}/{table}.parquet')")
    cur = con.execute(reference_sql.load(name))
    return [d[0] for d in cur.description], cur.fetchall()


def _norm(v, places: int):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, places)
    if isinstance(v, decimal.Decimal):
        return round(float(v), places)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def differences(df, raw_dir: str, name: str, ordered: bool = False, places: int = 6, skip=AUDIT_TIMES) -> str | None:
    """None when ``df`` equals the reference result (column names, values, and row
    order when ``ordered``); else a short description of the difference."""
    ref_cols, ref_rows = run_reference(raw_dir, name)
    cols = [c for c in df.columns if c not in skip]
    missing = [c for c in cols if c not in ref_cols]
    if missing:
        return f"columns not in reference: {missing}"
    idx = [ref_cols.index(c) for c in cols]
    got = [tuple(_norm(r[c], places) for c in cols) for r in df.select(*cols).collect()]
    want = [tuple(_norm(r[i], places) for i in idx) for r in ref_rows]
    if not ordered:
        got, want = sorted(got, key=repr), sorted(want, key=repr)
    if got == want:
        return None
    only_got = [r for r in got if r not in set(want)][:3]
    only_want = [r for r in want if r not in set(got)][:3]
    return f"{len(got)} rows vs {len(want)}; only in result {only_got}; only in reference {only_want}"
