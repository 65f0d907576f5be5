"""Loading CSV exports as they are delivered: with headers, but without declared types."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarflow.jobs.context import BRONZE, default_database
from bazaarflow.jobs.layers import COMMENTS
from bazaarflow.operators.columns import AUDIT_COLUMNS, drop_columns
from bazaarflow.plans.profile import column_profile
from bazaarflow.sources.exports import read_csv
from bazaarflow.sources.tables import TableStore


def load_csv_exports(spark: SparkSession, csv_dir: str, database: str | None = None, root: str | None = None) -> DataFrame:
    """Load ``<csv_dir>/raw_customers.csv`` and the other three exports, store their bronze
    tables, and profile every column of these.

    Types are inferred from all values of a column, so a delivery shows what it holds: an id
    column with a stray word in it turns up as text."""
    store = TableStore(spark, database or f"{default_database(csv_dir)}_csv", root)
    profiles = []
    for table, (export, build) in BRONZE.items():
        name = f"bronze_{table}"
        stored = store.write(build(read_csv(spark, f"{csv_dir.rstrip('/')}/{export}.csv")), name, COMMENTS[name], {"quality": "bronze", "types": "inferred"})
        profiles.append(column_profile(drop_columns(stored, AUDIT_COLUMNS)).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, profiles)
