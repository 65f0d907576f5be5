"""Column profiles: what each column of a table holds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def column_profile(df: DataFrame) -> DataFrame:
    """``column_name, data_type, row_count, filled_count, distinct_values``, one row per column.

    A value is filled when it is neither null nor empty text.  All columns are counted in one
    pass: values are grouped by column and text, with a partial count before the shuffle, so
    a value that fills a column costs no more than a rare one."""

    def text(name: str, kind: str) -> Column:
        column = F.col(f"`{name}`")
        return (column + 0 if kind in ("double", "float") else column).cast("string")  # -0.0 equals 0.0

    cells = F.array(*[F.struct(F.lit(i).alias("place"), text(name, kind).alias("value")) for i, (name, kind) in enumerate(df.dtypes)])
    counts = df.select(F.explode(cells).alias("cell")).groupBy("cell.place", "cell.value").agg(F.count(F.lit(1)).alias("n"))
    filled = F.coalesce(F.col("value") != "", F.lit(False))
    found = counts.groupBy("place").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(filled, F.col("n")).otherwise(0)).alias("filled_count"), F.count_if(filled).alias("distinct_values")
    )
    columns = df.sparkSession.createDataFrame([(i, *column) for i, column in enumerate(df.dtypes)], "place int, column_name string, data_type string")
    totals = [F.coalesce(c, F.lit(0)).alias(c) for c in ("row_count", "filled_count", "distinct_values")]
    return columns.join(found, "place", "left").select("column_name", "data_type", *totals)
