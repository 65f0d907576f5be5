"""Product recommendations: what customers of the same taste went on to buy.

A customer's taste is the category they order most.  Over the latest ``HORIZON_DAYS`` we
count how often customers of each taste ordered from each category, against what the
category's share of all orders suggests.  A product's score for a taste is its number of
buyers times that ratio, which few orders barely move from 1.  So best sellers lead, and
they give way where customers of that taste are known to prefer something else.

Each taste has one ranking of all products on offer, and a customer gets the first places
of it that they haven't ordered.  These are found as gaps between the places of what they
did order, so nothing is listed per customer but their own products and the result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaarflow.operators.relational import lookup_join
from bazaarflow.session import settle

HORIZON_DAYS = 90
PER_CUSTOMER = 10
# Expected orders at which a taste's own figures count as much as the overall ones.
STEADY_ORDERS = 50
# Places of each ranking that almost all results come from; this part is broadcast.
TOP_PLACES = 500


def products_on_offer(products: DataFrame) -> DataFrame:
    return products.filter(~F.col("Product_Status").eqNullSafe("Discontinued")).select("Product_ID", "Category")


def tastes(orders: DataFrame) -> DataFrame:
    """``Customer_ID, taste``: the category that each customer ordered most, of equal ones the
    first; ``orders`` carry their category.  Customers without any have an empty taste."""
    counts = orders.groupBy("Customer_ID", "Category").agg(F.count("Category").alias("n"))
    best = F.max_by("Category", F.struct("n", F.hash("Category"), "Category"))
    return counts.groupBy("Customer_ID").agg(F.coalesce(best, F.lit("")).alias("taste"))


def taste_ratios(orders: DataFrame, start: dt.date) -> DataFrame:
    """``taste, Category, ratio``: orders after ``start`` by customers whose taste was formed
    until then, against the number that the category's share of these orders suggests."""
    later = orders.filter(F.col("Order_Date") > F.lit(start)).join(tastes(orders.filter(F.col("Order_Date") <= F.lit(start))), "Customer_ID")
    counts = settle(later.filter("Category is not null").groupBy("taste", "Category").agg(F.count(F.lit(1)).alias("n")))
    by_taste = counts.groupBy("taste").agg(F.sum("n").alias("of_taste"))
    by_category = counts.groupBy("Category").agg(F.sum("n").alias("of_category"))
    shares = by_category.agg(F.collect_list(F.struct("Category", "of_category"))).scalar()  # one entry per category
    every = by_taste.select("*", F.inline(shares))
    expected = F.col("of_taste") * F.col("of_category") / counts.agg(F.sum("n")).scalar()
    ratio = (F.coalesce("n", F.lit(0)) + STEADY_ORDERS) / (expected + STEADY_ORDERS)
    return every.join(counts, ["taste", "Category"], "left").select("taste", "Category", ratio.alias("ratio"))


def rank_products(buyers: DataFrame, offered: DataFrame, taste_list: DataFrame, ratios: DataFrame | None) -> DataFrame:
    """``taste, Product_ID, place``: all products on offer in order, for each taste."""
    scored = offered.join(buyers, "Product_ID", "left").withColumn("score", F.coalesce("buyers", F.lit(0)).cast("double"))
    # There are as many tastes as categories, and one more.
    scored = scored.withColumn("taste", F.explode(taste_list.agg(F.collect_set("taste")).scalar()))
    if ratios is not None:
        scored = scored.join(F.broadcast(ratios), ["taste", "Category"], "left").withColumn("score", F.col("score") * F.coalesce("ratio", F.lit(1.0)))
    order = Window.partitionBy("taste").orderBy(F.desc("score"), "Product_ID")
    return scored.select("taste", "Product_ID", F.row_number().over(order).alias("place"))


def first_not_ordered(customers: DataFrame, bought: DataFrame, ranking: DataFrame, count: int = PER_CUSTOMER) -> DataFrame:
    """``Customer_ID, rank, Product_ID``: for each of ``customers`` (with their taste) the first
    ``count`` products of its ranking that are not among those ``bought``."""
    placed = bought.join(customers, "Customer_ID").join(ranking, ["taste", "Product_ID"]).select("Customer_ID", "taste", "place")
    sizes = ranking.groupBy("taste").agg((F.max("place") + 1).alias("place"))
    ends = customers.join(F.broadcast(sizes), "taste").select("Customer_ID", "taste", "place")
    own = Window.partitionBy("Customer_ID").orderBy("place")
    gaps = placed.unionByName(ends).select(
        "Customer_ID",
        "taste",
        (F.coalesce(F.lag("place").over(own), F.lit(0)) + 1).alias("begin"),
        F.col("place").alias("end"),
        (F.row_number().over(own) - 1).alias("skipped"),
    )
    last = F.least(F.col("end") - 1, F.col("skipped") + count)
    free = gaps.filter(last >= F.col("begin")).select("Customer_ID", "taste", "skipped", F.explode(F.sequence("begin", last)).alias("place"))
    free = free.withColumn("rank", (F.col("place") - F.col("skipped")).cast("int"))
    top = F.broadcast(ranking.filter(F.col("place") <= TOP_PLACES))
    named = free.filter(F.col("place") <= TOP_PLACES).join(top, ["taste", "place"])
    rest = free.filter(F.col("place") > TOP_PLACES).join(ranking.filter(F.col("place") > TOP_PLACES), ["taste", "place"])
    return named.unionByName(rest).select("Customer_ID", "rank", "Product_ID")


def recommend(orders: DataFrame, products: DataFrame, as_of: dt.date, personal: bool = True) -> DataFrame:
    """``as_of, Customer_ID, rank, Product_ID`` for every customer with an order by ``as_of``.

    Only orders up to that day count.  Without ``personal`` everybody gets from the same list
    of best sellers."""
    known = orders.filter(F.col("Order_Date") <= F.lit(as_of)).select("Customer_ID", "Product_ID", "Order_Date")
    known = lookup_join(known, products, "Product_ID", ["Category"])
    # Several steps read each of these, so they are stored instead of being made again.
    bought = settle(known.filter("Product_ID is not null").select("Customer_ID", "Product_ID").distinct())
    buyers = bought.groupBy("Product_ID").agg(F.count(F.lit(1)).alias("buyers"))
    customers = settle(tastes(known) if personal else known.select("Customer_ID", F.lit("").alias("taste")).distinct())
    ratios = taste_ratios(known, as_of - dt.timedelta(days=HORIZON_DAYS)) if personal else None
    ranking = settle(rank_products(buyers, products_on_offer(products), customers.select("taste").distinct(), ratios))
    return first_not_ordered(customers, bought, ranking).select(F.lit(as_of).alias("as_of"), "*")


def count_hits(recommended: DataFrame, orders: DataFrame) -> DataFrame:
    """``as_of, recommended, hits``: how many recommended products the customer ordered within
    ``HORIZON_DAYS`` after."""
    days = orders.select("Customer_ID", "Product_ID", "Order_Date").distinct()
    later = recommended.join(days, ["Customer_ID", "Product_ID"]).filter(
        (F.col("Order_Date") > F.col("as_of")) & (F.col("Order_Date") <= F.date_add("as_of", HORIZON_DAYS))
    )
    hits = later.select("as_of", "Customer_ID", "Product_ID").distinct().groupBy("as_of").agg(F.count(F.lit(1)).alias("hits"))
    counts = recommended.groupBy("as_of").agg(F.count(F.lit(1)).alias("recommended"))
    return counts.join(hits, "as_of", "left").select("as_of", "recommended", F.coalesce("hits", F.lit(0)).alias("hits"))
