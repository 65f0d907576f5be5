"""Reference SQL for the plans, in the DuckDB dialect, used by the tests as an
independent statement of what each query returns.

Each ``<name>.sql`` file holds one SELECT that may name the raw exports (``raw_orders``
...), the silver and gold tables, and the helper relations defined here; :func:`load`
prepends the definitions it needs as a WITH clause, so the SQL runs against the raw
exports alone.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent

# Derived relations in dependency order; each is defined by the file of the same name.
DERIVED = [
    "cleaned_customers",
    "cleaned_products",
    "cleaned_orders",
    "cleaned_payments",
    "silver_customers",
    "silver_products",
    "silver_orders",
    "silver_payments",
    "update_lines_passing",
    "merged_orders",
    "order_version_history",
    "gold_revenue_by_category_city",
    "gold_customer_performance",
    "gold_payment_analytics",
    "gold_stock_risk",
]


def _text(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text().strip().rstrip(";")


def _needs(sql: str, name: str) -> bool:
    return re.search(rf"\b{name}\b", sql) is not None


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def load(name: str) -> str:
    """The self-contained SQL of query ``name``."""
    body = _text(name)
    needed: list[str] = []
    pending = body
    for rel in reversed(DERIVED):
        if rel != name and _needs(pending, rel):
            needed.append(rel)
            pending += "\n" + _text(rel)
    ctes = [f"{rel} AS (\n{_text(rel)}\n)" for rel in DERIVED if rel in needed]
    if not ctes:
        return body
    if re.match(r"WITH\s", body, re.IGNORECASE):
        return "WITH " + ",\n".join(ctes) + ",\n" + body[4:].lstrip()
    return "WITH " + ",\n".join(ctes) + "\n" + body
