"""Jobs building and storing one pipeline table each from the raw exports.

Each job builds its table from the raw folder (bronze from the export, silver from
bronze, gold from silver), stores it as a new version in the pipeline namespace, and
returns the stored rows.  Silver jobs count their rules during the same write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bazaarflow.jobs.context import Pipeline
from bazaarflow.operators.quality import METRICS_SCHEMA, observe_rules, observed_metrics
from bazaarflow.plans import silver as silver_plans

COMMENTS = {
    "bronze_customers": "Customer lines as exported, stamped with load time",
    "bronze_products": "Catalog lines as exported, three headers renamed",
    "bronze_orders": "Order lines as exported, quantity header renamed",
    "bronze_payments": "Payment attempts as exported, without the unnamed columns",
    "silver_customers": "Each customer once, text tidied, rows without a valid id or age removed",
    "silver_products": "Each product once, with launch day and a low-stock mark",
    "silver_orders": "Each order once, day serials turned into dates",
    "silver_payments": "Each payment attempt once, money and dates read from text",
    "gold_revenue_by_category_city": "Sales totals for every pair of category and buyer's city",
    "gold_customer_performance": "What each buyer ordered, spent and returned, and their spend class",
    "gold_payment_analytics": "How payments of each mode turned out",
    "gold_stock_risk": "How long each product's stock lasts at last year's rate",
}


def layer_of(name: str) -> str:
    return name.split("_", 1)[0]


def table_properties(name: str, versions: dict[str, str]) -> dict:
    """What is stored with a table; ``versions`` are those of the exports, by table.  Bronze
    and silver tables name the version of the export files that they hold."""
    layer, _, table = name.partition("_")
    props = {"quality": layer}
    if layer in ("bronze", "silver"):
        props["exports"] = versions[table]
    if layer == "silver":
        props["layout"] = silver_plans.SILVER_LAYOUT
    return props


def store_table(p: Pipeline, df: DataFrame, name: str) -> DataFrame:
    return p.store.write(df, name, COMMENTS.get(name, ""), table_properties(name, p.export_versions()))


def store_silver(p: Pipeline, table: str, cleaned: DataFrame) -> tuple[DataFrame, list[tuple]]:
    """Validate cleaned rows and store them as ``silver_<table>``, counting every rule in
    the same pass; returns the stored table and the rule counts."""
    rules = silver_plans.TABLES[table][1]
    observed, obs = observe_rules(cleaned, rules, f"rules_{table}")
    stored = store_table(p, silver_plans.validated(observed, table, p.at), f"silver_{table}")
    return stored, observed_metrics(obs, rules, table)


def _bronze(spark: SparkSession, raw_dir: str, table: str) -> DataFrame:
    p = Pipeline(spark, raw_dir, use_stored=False)
    return store_table(p, p.bronze(table), f"bronze_{table}")


def _silver(spark: SparkSession, raw_dir: str, table: str) -> DataFrame:
    p = Pipeline(spark, raw_dir, use_stored=False)
    stored, metrics = store_silver(p, table, p.cleaned(table))
    p.store.write(spark.createDataFrame(metrics, METRICS_SCHEMA), f"silver_{table}_expectations",
                  f"Rule pass and fail counts of silver_{table}", {"quality": "silver"})
    return stored


def _gold(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    p = Pipeline(spark, raw_dir, use_stored=False)
    return store_table(p, p.gold(name), name)


def bronze_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load the customers export unchanged into ``bronze_customers``."""
    return _bronze(spark, raw_dir, "customers")


def bronze_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load the products export, repairing three headers, into ``bronze_products``."""
    return _bronze(spark, raw_dir, "products")


def bronze_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load the orders export, repairing the quantity header, into ``bronze_orders``."""
    return _bronze(spark, raw_dir, "orders")


def bronze_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load the payments export, unpadding headers and dropping blank columns."""
    return _bronze(spark, raw_dir, "payments")


def silver_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Clean customers: one row per id, text trimmed, device labelled, invalid dropped."""
    return _silver(spark, raw_dir, "customers")


def silver_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Clean products: one row per id, launch date parsed, stock risk flagged."""
    return _silver(spark, raw_dir, "products")


def silver_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Clean orders: one row per id, date converted, amounts as double."""
    return _silver(spark, raw_dir, "orders")


def silver_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Clean payments: one row per id, rupee text and dates parsed."""
    return _silver(spark, raw_dir, "payments")


def gold_revenue_by_category_city(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Revenue summary per product category and customer city."""
    return _gold(spark, raw_dir, "gold_revenue_by_category_city")


def gold_customer_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Spend summary and segment per customer with orders."""
    return _gold(spark, raw_dir, "gold_customer_performance")


def gold_payment_analytics(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Payment outcome summary per payment mode."""
    return _gold(spark, raw_dir, "gold_payment_analytics")


def gold_stock_risk(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stock cover and status per product."""
    return _gold(spark, raw_dir, "gold_stock_risk")
