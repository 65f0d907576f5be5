"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarflow.llm.common import settle

TASK_ROWS = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, label`` for every end of the edges ``a, b``; the label is the smallest node.

    Alternates two steps that point neighbours at the smallest node around: first the larger
    neighbours of each node, then the smaller ones and the node itself.  The number of rounds
    grows with the logarithm of the graph's size.  A node with many edges takes part through
    sums and joins only, so it is never in one task alone.
    """
    links = settle(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    state, rows = None, links.count()
    while True:
        links = links.coalesce(rows // TASK_ROWS + 1)  # few links need few files
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        down = larger.distinct()
        least = down.groupBy("a").agg(F.min("b").alias("least"))
        smaller = down.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = settle(smaller.unionByName(least.withColumnRenamed("least", "b")).distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state, rows = now, now[0]
    return links.select(F.col("a").alias("node"), F.col("b").alias("label")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct()
    )
