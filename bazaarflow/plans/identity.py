"""Customers who may be one person registered twice."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BAND_YEARS = 5


def _tidy(name: str) -> Column:
    """Lower case, without spaces at the ends and with single ones inside; null when empty."""
    tidy = F.regexp_replace(F.lower(F.btrim(F.col(name), F.lit(" "))), " +", " ")
    return F.when(tidy != "", tidy)


def _variants(name: Column) -> Column:
    """Hashes of a name and of all that is left of it when one character is taken out."""
    shorter = F.transform(F.sequence(F.lit(1), F.length(name)), lambda i: F.xxhash64(F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name)))))
    return F.array_distinct(F.concat(F.array(F.xxhash64(name)), shorter))


def _band(age: Column) -> Column:
    return F.floor(age / BAND_YEARS)


def customer_identity_matches(customers: DataFrame) -> DataFrame:
    """Pairs of customers of the same city, ages at most one year apart, whose names are equal
    (``name_distance`` 0) or differ by one character added, removed or replaced (1).

    Two names that differ so have exactly one variant in common: the shorter name itself, or
    what is left without the replaced character.  So customers meet where city, age band and a
    variant agree, and every pair is found once: equal names count only where they meet whole,
    and customers who share two bands only in that of the older one."""
    people = customers.select("Customer_ID", "Age", _tidy("City").alias("city"), _tidy("Name").alias("name")).dropna()
    # The last age of a band also meets the first one of the next.
    bands = F.array_distinct(F.array(_band(F.col("Age")), _band(F.col("Age") + 1)))
    keyed = people.withColumn("band", F.explode(bands)).withColumn("variant", F.explode(_variants(F.col("name"))))
    # Spark takes the exploded rows for as few as the customers, and would broadcast them.
    a, b = keyed.alias("a"), keyed.alias("b").hint("merge")
    ages = (F.abs(F.col("a.Age") - F.col("b.Age")) <= 1) & (F.col("a.band") == _band(F.greatest("a.Age", "b.Age")))
    equal = F.col("a.name") == F.col("b.name")
    close = F.when(equal, F.col("a.variant") == F.xxhash64("a.name")).otherwise(F.levenshtein("a.name", "b.name", 1) == 1)
    same_key = reduce(and_, [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("city", "band", "variant")])
    pairs = a.join(b, same_key & (F.col("a.Customer_ID") < F.col("b.Customer_ID")) & ages & close)
    return pairs.select(F.col("a.Customer_ID").alias("customer_a"), F.col("b.Customer_ID").alias("customer_b"), F.when(equal, 0).otherwise(1).alias("name_distance"))
