"""Market-basket mining over customers' purchases."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarflow.operators.relational import lookup_join
from bazaarflow.session import settle

# Frequent category sets: smallest share of buying customers, in percent.
MIN_SUPPORT_PCT = 1.0
# Frequent product pairs: smallest number of common buying customers.
MIN_COMMON_CUSTOMERS = 50
# Customers that fit one mask of a product's buyers.
MASK_BITS = 63
# Purchase sequences: smallest number of customers, whatever their share.
MIN_SEQUENCE_CUSTOMERS = 10
ANY_LENGTH = (1 << 31) - 1


def category_baskets(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Per customer, the set of (non-null) product categories they bought.  A basket
    holds at most one entry per category, so even the bulk buyer's is small."""
    enriched = lookup_join(orders, products, "Product_ID", ["Category"]).filter(F.col("Category").isNotNull())
    return enriched.groupBy("Customer_ID").agg(F.collect_set("Category").alias("items"))


def frequent_category_sets(orders: DataFrame, products: DataFrame, min_support_pct: float = MIN_SUPPORT_PCT) -> DataFrame:
    """Category sets bought (all of them) by at least ``min_support_pct`` percent of the
    customers with a non-empty basket, mined with Spark's parallel FP-Growth.  Supports
    are exact counts; the threshold is re-applied in integer arithmetic."""
    baskets = settle(category_baskets(orders, products))  # the miner reads them several times
    n = baskets.agg(F.count(F.lit(1))).scalar()
    model = FPGrowth(itemsCol="items", minSupport=min_support_pct / 100.0 * 0.999, minConfidence=1.0).fit(baskets)
    sets = model.freqItemsets
    return sets.select(
        F.array_sort("items").alias("categories"),
        F.size("items").cast("int").alias("set_size"),
        F.col("freq").cast("bigint").alias("support"),
        (F.col("freq") * 100.0 / n).alias("support_pct"),
    ).filter(F.col("support") * 100 >= n * F.lit(min_support_pct))


def frequent_product_pairs(orders: DataFrame, min_common: int = MIN_COMMON_CUSTOMERS) -> DataFrame:
    """Pairs of different products bought by at least ``min_common`` common customers,
    with their lift, counted exactly without listing every pair inside a large basket.

    A pair can only qualify if both products have ``min_common`` buyers, so baskets are
    first cut to those products.  The largest baskets, fewer than ``min_common``, are
    *heavy*.  Each heavy customer is one bit, and each product carries the bits of its heavy
    buyers, so two products' common heavy buyers are the bits that both have.  The other
    baskets list their pairs; a qualifying pair is among them, as heavy customers alone are
    too few."""
    bought = orders.filter(F.col("Product_ID").isNotNull()).select("Customer_ID", "Product_ID").distinct()
    buyers = bought.groupBy("Product_ID").agg(F.count(F.lit(1)).alias("buyers"))
    n = bought.select("Customer_ID").distinct().agg(F.count(F.lit(1))).scalar()
    frequent = buyers.filter(F.col("buyers") >= min_common)
    kept = bought.join(frequent.select("Product_ID"), "Product_ID", "left_semi")

    sizes = kept.groupBy("Customer_ID").agg(F.count(F.lit(1)).alias("size"))
    largest = sizes.orderBy(F.col("size").desc(), F.col("Customer_ID")).limit(min(min_common - 1, MASK_BITS))
    heavy = largest.agg(F.sort_array(F.collect_list("Customer_ID")).alias("ids")).select(F.posexplode("ids").alias("bit", "Customer_ID"))
    light = kept.join(heavy, "Customer_ID", "left_anti")
    masks = kept.join(heavy, "Customer_ID").groupBy("Product_ID").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("mask"))
    products = frequent.join(masks, "Product_ID", "left").withColumn("mask", F.coalesce("mask", F.lit(0)))

    a, b = light.alias("a"), light.alias("b")
    light_pairs = (
        a.join(b, (F.col("a.Customer_ID") == F.col("b.Customer_ID")) & (F.col("a.Product_ID") < F.col("b.Product_ID")))
        .groupBy(F.col("a.Product_ID").alias("product_a"), F.col("b.Product_ID").alias("product_b"))
        .agg(F.count(F.lit(1)).alias("light_common"))
        .filter(F.col("light_common") >= min_common - min(min_common - 1, MASK_BITS))
    )
    first, second = (products.select(*[F.col(c).alias(f"{c}_{side}") for c in products.columns]) for side in "ab")
    common = F.col("light_common") + F.bit_count(F.col("mask_a").bitwiseAND(F.col("mask_b")))
    return (
        light_pairs.join(first.withColumnRenamed("Product_ID_a", "product_a"), "product_a")
        .join(second.withColumnRenamed("Product_ID_b", "product_b"), "product_b")
        .withColumn("common_customers", common.cast("bigint"))
        .filter(F.col("common_customers") >= min_common)
        .select(
            "product_a",
            "product_b",
            "common_customers",
            (F.col("common_customers") * F.lit(n) / (F.col("buyers_a") * F.col("buyers_b"))).alias("lift"),
        )
    )


def category_purchase_sequences(
    orders: DataFrame, products: DataFrame, min_support_pct: float = MIN_SUPPORT_PCT, min_customers: int = MIN_SEQUENCE_CUSTOMERS
) -> DataFrame:
    """Categories that customers buy one after another, each on a later day than the one
    before, with the number of customers who do and the share of those who got as far as
    the last category but one.

    Mined with Spark's parallel PrefixSpan.  A customer's orders of one day are one set, so
    they never follow each other, and a busy customer counts once per sequence."""
    days = orders.filter("Order_Date is not null").select("Customer_ID", "Product_ID", "Order_Date").distinct()
    bought = lookup_join(days, products, "Product_ID", ["Category"]).filter("Category is not null")
    daily = bought.groupBy("Customer_ID", "Order_Date").agg(F.collect_set("Category").alias("bought"))
    histories = daily.groupBy("Customer_ID").agg(F.sort_array(F.collect_list(F.struct("Order_Date", "bought")))["bought"].alias("sequence"))
    n = histories.count()
    least = max(float(min_customers), n * min_support_pct / 100)
    if n < least:
        return histories.sparkSession.createDataFrame([], "categories array<string>, support bigint, next_share double")
    miner = PrefixSpan(minSupport=least / n * 0.999, maxPatternLength=ANY_LENGTH)
    found = miner.findFrequentSequentialPatterns(histories).filter(F.col("freq") >= least)
    # Sets bought on one day are left out; each step is a single category.
    steps = found.filter(F.forall("sequence", lambda bought: F.size(bought) == 1)).select(F.flatten("sequence").alias("categories"), F.col("freq").alias("support"))
    shorter = steps.select(F.col("categories").alias("_start"), F.col("support").alias("_before"))
    steps = steps.withColumn("_start", F.slice("categories", F.lit(1), F.size("categories") - 1))
    return steps.join(shorter, "_start", "left").select("categories", "support", (F.col("support") / F.coalesce("_before", F.lit(n))).alias("next_share"))
