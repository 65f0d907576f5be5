"""Approximate aggregates and sampling, for questions where a bounded error buys a
single cheap pass: HyperLogLog++ distinct counts, quantile sketches, heavy hitters and a
reproducible random sample."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarflow.operators.relational import lookup_join

# Relative standard deviation of the distinct-count sketches (about 1%).
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error about n / accuracy.
QUANTILE_ACCURACY = 10000
# Registers of a mergeable sketch, as a power of two (standard error about 0.8%).
SKETCH_BITS = 14
BUYER_PERIODS = (7, 30, 365)


def approx_distinct_customers_by_city(orders: DataFrame, customers: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct buying customers per customer city (HyperLogLog++).  Buyers are
    reduced to distinct ids before the city lookup, so the join sees one row each."""
    enriched = lookup_join(orders.select("Customer_ID").distinct(), customers, "Customer_ID", ["City"])
    return enriched.groupBy("City").agg(F.approx_count_distinct("Customer_ID", rsd).alias("approx_customers"))


def approx_daily_active_customers(orders: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct buying customers per order day."""
    return (
        orders.filter(F.col("Order_Date").isNotNull())
        .groupBy(F.col("Order_Date").alias("order_date"))
        .agg(F.approx_count_distinct("Customer_ID", rsd).alias("approx_customers"))
    )


def approx_top_products(orders: DataFrame, share: float = 0.01) -> DataFrame:
    """Products selling more than ``share`` of all units.

    Units are totalled per product with a map-side partial aggregate -- as cheap as a
    sketch in Spark, and exact, so the reported counts carry no error -- and compared
    with the overall total, computed once as a scalar subquery."""
    sold = orders.filter(F.col("Product_ID").isNotNull() & (F.col("Quantity") > 0))
    per_product = sold.groupBy("Product_ID").agg(F.sum("Quantity").cast("bigint").alias("approx_units"))
    total = sold.agg(F.sum("Quantity")).scalar()
    return per_product.filter(F.col("approx_units") > total * F.lit(share))


def order_value_percentiles(
    orders: DataFrame, products: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Order count and the 50th, 90th and 99th percentile order value per category; each
    percentile is an actual order value whose rank is within n / ``accuracy``."""
    enriched = lookup_join(orders, products, "Product_ID", ["Category"])
    summary = enriched.groupBy("Category").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.percentile_approx("Total_Amount", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return summary.select(
        "Category", "order_count", *[F.col("_q")[i].alias(name) for i, name in enumerate(["p50", "p90", "p99"])]
    )


def stratified_order_sample(
    orders: DataFrame, products: DataFrame, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """Each order kept independently with probability ``fraction`` within its category.

    The draw hashes the order id with the seed, so it does not depend on partitioning or
    row order: one seed gives one sample on every run and cluster size."""
    buckets = 1_000_000
    draw = F.pmod(F.xxhash64(F.col("Order_ID"), F.lit(seed)), F.lit(buckets))
    enriched = lookup_join(orders, products, "Product_ID", ["Category"])
    return enriched.filter(draw < F.lit(int(round(fraction * buckets)))).select(
        "Category", "Order_ID", "Customer_ID", "Product_ID", "Order_Date", "Quantity", "Total_Amount", "Order_Status"
    )


def order_day_digests(orders: DataFrame) -> DataFrame:
    """``order_date, digest``: changes when the buyers of a day do."""
    buyers = F.sum(F.xxhash64("Customer_ID").cast("decimal(38,0)")).cast("string")
    dated = orders.filter("Order_Date is not null").groupBy(F.col("Order_Date").alias("order_date"))
    return dated.agg(F.concat_ws("-", F.count(F.lit(1)).cast("string"), buyers).alias("digest"))


def daily_buyer_sketches(orders: DataFrame) -> DataFrame:
    """``order_date, buyers``: each order day's customers as a mergeable sketch."""
    dated = orders.filter("Order_Date is not null").groupBy(F.col("Order_Date").alias("order_date"))
    return dated.agg(F.hll_sketch_agg("Customer_ID", F.lit(SKETCH_BITS)).alias("buyers"))


def buyers_by_period(sketches: DataFrame, periods: Sequence[int] = BUYER_PERIODS) -> DataFrame:
    """Estimated distinct buyers of the ``periods`` (in days) that end with each order day,
    from :func:`daily_buyer_sketches` alone.

    Sketches are first merged into blocks of 1, 2, 4, ... days.  Any period is a few such
    blocks, so a year costs about as much as a week."""
    levels = range(max(periods).bit_length())
    day = F.unix_date("order_date")
    block = F.explode(F.array(*[F.struct(F.lit(k).alias("level"), F.shiftright(day, k).alias("block")) for k in levels]))
    merged = sketches.select("buyers", block.alias("b")).groupBy("b.level", "b.block").agg(F.hll_union_agg("buyers").alias("buyers"))

    ends = sketches.select(F.col("order_date").alias("end_date"), F.explode(F.array(*map(F.lit, periods))).alias("period_days"))
    stop = F.unix_date("end_date") + 1

    def parts(level: int) -> list[Column]:
        # The whole blocks of this size in the period; one at either end may lie in no larger one.
        first = F.ceil((stop - F.col("period_days")) / (1 << level)).cast("int")
        last = F.shiftright(stop, level)
        ends_here = ((first, first), (last, last - 1))
        return [F.when((first < last) & (F.pmod(edge, F.lit(2)) == 1), F.struct(F.lit(level).alias("level"), own.alias("block"))) for edge, own in ends_here]

    wanted = F.explode(F.array_compact(F.array(*[part for level in levels for part in parts(level)])))
    pieces = ends.select("end_date", "period_days", wanted.alias("p")).select("end_date", "period_days", "p.*")
    found = pieces.join(merged, ["level", "block"]).groupBy("end_date", "period_days")
    return found.agg(F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_customers"))
