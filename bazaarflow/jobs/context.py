"""The lazily built pipeline over one folder of raw exports."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from bazaarflow.plans import bronze as bronze_plans
from bazaarflow.plans import gold as gold_plans
from bazaarflow.plans import silver as silver_plans
from bazaarflow.sources.exports import export_format, export_versions, read_raw
from bazaarflow.sources.tables import TableStore

# Bronze table of each export and the function building it.
BRONZE = {
    "customers": ("raw_customers", bronze_plans.bronze_customers),
    "products": ("raw_products", bronze_plans.bronze_products),
    "orders": ("raw_orders", bronze_plans.bronze_orders),
    "payments": ("raw_payments", bronze_plans.bronze_payments),
}
SILVER = {
    "customers": silver_plans.silver_customers,
    "products": silver_plans.silver_products,
    "orders": silver_plans.silver_orders,
    "payments": silver_plans.silver_payments,
}
LAYER_TABLES = {
    "bronze": ["bronze_customers", "bronze_products", "bronze_orders", "bronze_payments"],
    "silver": ["silver_customers", "silver_products", "silver_orders", "silver_payments"],
    "gold": [
        "gold_revenue_by_category_city",
        "gold_customer_performance",
        "gold_payment_analytics",
        "gold_stock_risk",
    ],
}
ALL_TABLES = LAYER_TABLES["bronze"] + LAYER_TABLES["silver"] + LAYER_TABLES["gold"]


def default_database(raw_dir: str) -> str:
    """The namespace a raw folder's pipeline stores into unless one is given: one per
    source folder, so pipelines over different sources never replace each other.  The path
    counts as given, whatever the working directory."""
    digest = hashlib.sha1(raw_dir.rstrip("/").encode()).hexdigest()[:10]
    return f"retail_{digest}"


class Pipeline:
    """Bronze, silver and gold DataFrames of one raw folder, built on first use.

    Silver comes from the tables a refresh stored in the folder's namespace when they
    exist under the current silver layout and were built from the export files as they are
    now -- the deduplicated, columnar tables, so an analysis does not repeat the cleaning
    shuffle -- and is otherwise built from the exports (``use_stored=False`` always builds).  Building runs no job; plans built from
    the same property share their sub-plan, so Spark can reuse an exchange in a query."""

    def __init__(
        self,
        spark: SparkSession,
        raw_dir: str,
        fmt: str | None = None,
        at: Column | None = None,
        use_stored: bool = True,
        store: TableStore | None = None,
    ):
        self.spark = spark
        self.raw_dir = raw_dir
        self.fmt = export_format(spark, fmt)
        self.at = at
        self.use_stored = use_stored
        self._store = store
        self._cache: dict[tuple, DataFrame | dict] = {}

    def raw(self, name: str) -> DataFrame:
        key = ("raw", name)
        if key not in self._cache:
            self._cache[key] = read_raw(self.spark, self.raw_dir, name, self.fmt)
        return self._cache[key]

    def bronze(self, table: str) -> DataFrame:
        key = ("bronze", table)
        if key not in self._cache:
            raw_name, build = BRONZE[table]
            self._cache[key] = build(self.raw(raw_name), self.at)
        return self._cache[key]

    def cleaned(self, table: str) -> DataFrame:
        """Deduplicated and cleaned rows, before the drop rules."""
        key = ("cleaned", table)
        if key not in self._cache:
            self._cache[key] = silver_plans.CLEANERS[table](self.bronze(table))
        return self._cache[key]

    def stored_silver_version(self, table: str) -> str | None:
        """Version of the stored ``silver_<table>`` when it may be used, else None."""
        name = f"silver_{table}"
        if not (self.use_stored and self.store.exists(name)):
            return None
        properties = json.loads(self.store.entry(name)["properties"])
        if properties.get("layout") != silver_plans.SILVER_LAYOUT or not self._is_current(table, properties):
            return None
        return self.store.version(name)

    def _is_current(self, table: str, properties: dict) -> bool:
        fmt, _, _ = properties.get("exports", "").partition(":")
        return bool(fmt) and properties["exports"] == self.export_version(table, fmt)

    def export_version(self, table: str, fmt: str | None = None) -> str:
        """Format and fingerprint of the export files that ``table`` comes from."""
        fmt = fmt or self.fmt
        key = ("versions", fmt)
        if key not in self._cache:
            self._cache[key] = export_versions(self.spark, self.raw_dir, [export for export, _ in BRONZE.values()], fmt)
        return f"{fmt}:{self._cache[key].get(BRONZE[table][0], 'missing')}"

    def export_versions(self) -> dict[str, str]:
        return {table: self.export_version(table) for table in BRONZE}

    def silver(self, table: str) -> DataFrame:
        key = ("silver", table)
        if key not in self._cache:
            if self.stored_silver_version(table) is not None:
                self._cache[key] = self.store.read(f"silver_{table}")
            else:
                self._cache[key] = silver_plans.validated(self.cleaned(table), table, self.at)
        return self._cache[key]

    def silver_columns(self, table: str, columns: Sequence[str]) -> DataFrame:
        """Some columns of a silver table; building it shuffles only what decides them."""
        if self.stored_silver_version(table) is not None:
            return self.silver(table).select(*columns)
        lines = silver_plans.deciding_columns(self.bronze(table), table, columns)
        return silver_plans.validated(silver_plans.CLEANERS[table](lines), table, self.at).select(*columns)

    def gold(self, name: str) -> DataFrame:
        key = ("gold", name)
        if key not in self._cache:
            s = self.silver
            builders = {
                "gold_revenue_by_category_city": lambda: gold_plans.gold_revenue_by_category_city(
                    s("orders"), s("products"), s("customers"), self.at
                ),
                "gold_customer_performance": lambda: gold_plans.gold_customer_performance(
                    s("orders"), s("customers"), self.at
                ),
                "gold_payment_analytics": lambda: gold_plans.gold_payment_analytics(s("payments"), self.at),
                "gold_stock_risk": lambda: gold_plans.gold_stock_risk(s("products"), s("orders"), self.at),
            }
            self._cache[key] = builders[name]()
        return self._cache[key]

    def updates(self) -> DataFrame:
        return self.raw("raw_order_updates")

    @cached_property
    def store(self) -> TableStore:
        return self._store or TableStore(self.spark, default_database(self.raw_dir))
