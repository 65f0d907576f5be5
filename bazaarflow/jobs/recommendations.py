"""Product recommendations for every buying customer, with their back-test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarflow.jobs.context import Pipeline
from bazaarflow.plans import recommendations as plans
from bazaarflow.session import settle


def product_recommendations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Ten products for every buying customer that they have not ordered yet, as of the latest
    order day and, as a back-test, as of 90 days before.

    The back-test's hits are stored as ``product_recommendation_backtest``, next to the hits
    that plain best sellers would have had."""
    p = Pipeline(spark, raw_dir)
    # Cleaned once for all steps.
    orders = settle(p.silver("orders").filter("Order_Date is not null").select("Customer_ID", "Product_ID", "Order_Date"))
    products = settle(p.silver("products").select("Product_ID", "Category", "Product_Status"))
    today = orders.agg(F.max("Order_Date")).first()[0]
    if today is None:
        return spark.createDataFrame([], "as_of date, Customer_ID bigint, rank int, Product_ID bigint")
    earlier = today - dt.timedelta(days=plans.HORIZON_DAYS)
    past = p.store.write(plans.recommend(orders, products, earlier), "product_recommendations_past", "Recommendations made for the back-test", {"quality": "report"})
    plain = plans.recommend(orders, products, earlier, personal=False)
    compared = [plans.count_hits(rows, orders).withColumn("method", F.lit(name)) for name, rows in (("same taste", past), ("best sellers", plain))]
    p.store.write(compared[0].unionByName(compared[1]), "product_recommendation_backtest", "Hits of recommendations and of plain best sellers", {"quality": "report"})
    return plans.recommend(orders, products, today).unionByName(past)
