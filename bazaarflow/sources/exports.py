"""Raw export readers.

Exports are read with a declared schema: declared columns get their declared types, so
no inference pass runs over the data, and columns the schema does not know pass through.
Parquet exports match declared columns by name, taking the column list from the file
footer (no data is read for that); CSV exports match them by position, since their
headers carry units and padding, and are read as text and cast.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaarflow.schemas import RAW_EXPORTS

# Session setting that names the format of exports where a job is given none.
FORMAT_SETTING = "spark.bazaarflow.exportFormat"

# Rows of a CSV file that is written, as one task has to read a whole file.
FILE_ROWS = 200_000

# Values may hold commas, line breaks, outer spaces and backslashes; a quote is doubled.
CSV_DIALECT = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_format(spark: SparkSession, fmt: str | None = None) -> str:
    """``fmt``, else the format that the session sets for its exports, else ``parquet``."""
    return fmt or spark.conf.get(FORMAT_SETTING, "parquet")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast declared columns to their declared types, keep the frame's column order and
    extra columns, and add declared columns the frame lacks as typed nulls."""
    declared = {f.name: f.dataType for f in schema.fields}
    cols = []
    for name in df.columns:
        if name in declared and df.schema[name].dataType != declared[name]:
            cols.append(F.col(f"`{name}`").try_cast(declared[name]).alias(name))
        else:
            cols.append(F.col(f"`{name}`"))
    missing = [F.lit(None).cast(t).alias(n) for n, t in declared.items() if n not in df.columns]
    return df.select(*cols, *missing)


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a CSV export with a header line.  Values come back as they were written, with
    outer spaces, quotes and line breaks (the cleaning layer decides what to trim).  As a
    quoted value may hold line breaks, one task reads a whole file: deliver large exports
    as several files in a folder.

    With ``schema``, the declared fields name the leading columns by position -- CSV
    headers carry units, padding and blanks (``Quantity (nos.)``, `` Transaction_Fee ``,
    ``_c9``) that the declared names stand for -- and are cast to their declared types
    (unreadable text becomes null); further columns pass through under their header
    names.  Only the header line is read to find the columns.  Without ``schema`` the types
    are inferred, which reads the data once more."""
    df = spark.read.options(**CSV_DIALECT, inferSchema=schema is None).csv(path)
    if schema is None:
        return df
    declared = schema.fields
    cols = [
        F.col(_quoted(name)).try_cast(declared[i].dataType).alias(declared[i].name) if i < len(declared) else F.col(_quoted(name))
        for i, name in enumerate(df.columns)
    ]
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in declared[len(df.columns):]]
    return df.select(*cols, *missing)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a folder of CSV files of up to ``FILE_ROWS`` rows that :func:`read_csv` reads
    back unchanged, but for empty text, which becomes null."""
    df.write.options(**CSV_DIALECT, quoteAll="true", maxRecordsPerFile=FILE_ROWS).csv(path)


def read_export(spark: SparkSession, path: str, schema: T.StructType, fmt: str | None = None) -> DataFrame:
    """Read one export (``parquet`` or ``csv``, from the extension unless ``fmt``)."""
    fmt = fmt or ("csv" if path.lower().endswith(".csv") else "parquet")
    if fmt == "csv":
        return read_csv(spark, path, schema)
    return conform(spark.read.parquet(path), schema)


def export_versions(spark: SparkSession, raw_dir: str, names: Iterable[str], fmt: str = "parquet") -> dict[str, str]:
    """For each export a fingerprint of its files (path below the export, size, modification
    time); exports that don't exist are left out.

    Only file listings are read, those of all exports in one job."""
    pattern = f"{raw_dir.rstrip('/')}/{{{','.join(names)}}}.{fmt}"
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(pattern)
    place = rf"/([^/]+)\.{fmt}((?:/.*)?)$"
    mark = F.xxhash64(F.regexp_extract("path", place, 2), "length", "modificationTime").cast("decimal(38,0)")
    marks = files.groupBy(F.regexp_extract("path", place, 1).alias("name")).agg(F.count(F.lit(1)).alias("n"), F.sum(mark).alias("total"))
    return {row["name"]: f"{row['n']}-{row['total']}" for row in marks.collect()}


def read_raw(spark: SparkSession, raw_dir: str, name: str, fmt: str | None = None) -> DataFrame:
    """Read the export ``name`` (e.g. ``raw_orders``) stored as ``<raw_dir>/<name>.<fmt>``."""
    fmt = export_format(spark, fmt)
    return read_export(spark, os.path.join(raw_dir, f"{name}.{fmt}"), RAW_EXPORTS[name], fmt)
