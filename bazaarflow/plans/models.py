"""Predictive models and forecasts built with Spark ML and Spark SQL aggregates.

Each model trains on a deterministic split: a row belongs to the held-out part when a
hash of its key falls in the last ``HOLDOUT_PCT`` percent, so the split does not depend
on partitioning.  The held-out area under the ROC curve is returned next to the scores,
computed with DataFrame aggregates so the evaluation is distributed like the scoring.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.ml import Pipeline as MLPipeline
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaarflow.operators.relational import lookup_join
from bazaarflow.plans.customers import customer_rfm
from bazaarflow.session import settle

SEED = 42
HOLDOUT_PCT = 20
# Number of spend-behaviour clusters.
SPEND_CLUSTERS = 4
# Forecast horizon and the recent windows blended into the daily demand rate.
FORECAST_DAYS = 30
RATE_WINDOWS = ((28, 0.5), (90, 0.3), (365, 0.2))
# Days between ordering stock at the reorder level and the delivery arriving.
REORDER_LEAD_DAYS = 14


def fit_model(pipeline: MLPipeline, data: DataFrame, model_dir: str | None = None) -> PipelineModel:
    """Fit ``pipeline``; with ``model_dir``, store the fitted model there as a new
    version and return it as loaded back -- the artifact later scoring runs use, and a
    model free of the training summary (which refers to the session)."""
    model = pipeline.fit(data)
    if model_dir is None:
        return model
    version = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]
    path = f"{model_dir.rstrip('/')}/{version}"
    model.write().save(path)
    return PipelineModel.load(path)


def _holdout(key: str) -> F.Column:
    return F.pmod(F.xxhash64(F.col(key), F.lit(SEED)), F.lit(100)) >= 100 - HOLDOUT_PCT


def binary_auc(scored: DataFrame, label: str = "label", score: F.Column | None = None, bins: int = 10000) -> F.Column:
    """Area under the ROC curve of ``score`` (default: the positive-class probability)
    against a 0/1 ``label``, from a histogram of scores in ``bins`` equal bins: pairs
    in one bin count as ties.  One aggregation plus a running sum over at most ``bins``
    rows; returned as a scalar subquery column."""
    score = vector_to_array("probability")[1] if score is None else score
    binned = scored.select(
        F.least(F.floor(score * bins), F.lit(bins - 1)).cast("int").alias("_bin"), F.col(label).alias("_y")
    ).groupBy("_bin").agg(
        F.count_if(F.col("_y") == 1).alias("_pos"), F.count_if(F.col("_y") == 0).alias("_neg")
    )
    below = Window.orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    pairs = binned.select(
        (F.col("_pos") * (F.coalesce(F.sum("_neg").over(below), F.lit(0)) + F.col("_neg") * 0.5)).alias("_wins"),
        "_pos",
        "_neg",
    )
    return pairs.agg(F.try_divide(F.sum("_wins"), F.sum("_pos") * F.sum("_neg"))).scalar()


def customer_spend_clusters(orders: DataFrame, k: int = SPEND_CLUSTERS, model_dir: str | None = None) -> DataFrame:
    """Cluster buying customers by recency, frequency and spend (log-scaled and
    standardised) with k-means; clusters are numbered by mean spend, 0 the highest.  Buyers
    whose orders have no date are placed as if they had bought as long ago as anybody."""
    rfm = customer_rfm(orders)
    oldest = F.coalesce(rfm.agg(F.max("recency_days")).scalar(), F.lit(0))
    features = rfm.select(
        "*",
        F.log1p(F.coalesce("recency_days", oldest).cast("double")).alias("_r"),
        F.log1p(F.col("frequency").cast("double")).alias("_f"),
        F.log1p(F.greatest(F.col("monetary"), F.lit(0.0))).alias("_m"),
    )
    model = fit_model(
        MLPipeline(
            stages=[
                VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw"),
                StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
                KMeans(k=k, seed=SEED, featuresCol="features", predictionCol="_cluster"),
            ]
        ),
        features,
        model_dir,
    )
    assigned = model.transform(features)
    profile = assigned.groupBy("_cluster").agg(F.avg("monetary").alias("_mean_spend"), F.count(F.lit(1)).alias("cluster_size"))
    ranked = profile.select(
        "_cluster",
        "cluster_size",
        (F.row_number().over(Window.orderBy(F.col("_mean_spend").desc())) - 1).cast("int").alias("cluster"),
    )
    return assigned.join(F.broadcast(ranked), "_cluster").select(
        "Customer_ID", "recency_days", "frequency", "monetary", "cluster", "cluster_size"
    )


def payment_attempt_features(payments: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """One row per payment attempt: its mode, amount, its place among the order's
    attempts, and what the order was placed with (its status may follow from the payment,
    so it is left out); label 1 for a failed attempt (null when the
    status is neither Success nor Failed)."""
    attempt = F.row_number().over(
        Window.partitionBy("Order_ID").orderBy(F.col("Payment_Date").asc_nulls_last(), F.col("Payment_ID"))
    )
    order_side = lookup_join(
        orders.select("Order_ID", "Product_ID", "Quantity", "Total_Amount"), products, "Product_ID", ["Category"]
    )
    joined = payments.withColumn("attempt_no", attempt).join(order_side.drop("Product_ID"), "Order_ID", "left")
    return joined.select(
        "Payment_ID",
        "Order_ID",
        F.coalesce("Payment_Mode", F.lit("unknown")).alias("mode"),
        F.coalesce("Category", F.lit("unknown")).alias("category"),
        F.log1p(F.greatest(F.coalesce("Total_Amount", F.lit(0.0)), F.lit(0.0))).alias("log_amount"),
        F.coalesce(F.col("Quantity").cast("double"), F.lit(0.0)).alias("quantity"),
        F.col("attempt_no").cast("double").alias("attempt_no"),
        F.when(F.col("Payment_Status") == "Failed", 1.0).when(F.col("Payment_Status") == "Success", 0.0).alias("label"),
    )


def _classifier(categorical: list[str], numeric: list[str]) -> MLPipeline:
    indexed = [f"{c}_idx" for c in categorical]
    encoded = [f"{c}_vec" for c in categorical]
    return MLPipeline(
        stages=[
            StringIndexer(inputCols=categorical, outputCols=indexed, handleInvalid="keep"),
            OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
            VectorAssembler(inputCols=encoded + numeric, outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )


def payment_failure_model(
    payments: DataFrame, orders: DataFrame, products: DataFrame, model_dir: str | None = None
) -> DataFrame:
    """Logistic regression predicting a failed payment attempt; scores every attempt.
    ``holdout_auc`` is the area under the ROC curve on held-out attempts."""
    data = settle(payment_attempt_features(payments, orders, products))  # read again by each step
    labelled = data.filter(F.col("label").isNotNull())
    model = fit_model(
        _classifier(["mode", "category"], ["log_amount", "quantity", "attempt_no"]),
        labelled.filter(~_holdout("Payment_ID")),
        model_dir,
    )
    auc = binary_auc(model.transform(labelled.filter(_holdout("Payment_ID"))))
    scored = model.transform(data)
    return scored.select(
        "Payment_ID",
        "Order_ID",
        vector_to_array("probability")[1].alias("failure_probability"),
        F.col("prediction").cast("int").alias("predicted_failure"),
        F.col("label").cast("int").alias("failed"),
        _holdout("Payment_ID").alias("held_out"),
        auc.alias("holdout_auc"),
    )


# Statuses whose outcome is settled, used to train; the others are scored.
CLOSED_STATUSES = ("Delivered", "Returned", "Cancelled")
OPEN_STATUSES = ("Pending", "Shipped")


def order_return_features(orders: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per order: product, category, price and discount, the amount, and the
    customer's history of orders and returns on earlier days;
    label 1 for a returned order."""
    returned = F.coalesce((F.col("Order_Status") == "Returned").cast("int"), F.lit(0))
    # Totals per customer and day are few, even for the bulk buyer; joining by day as well
    # spreads that buyer's orders over many tasks.
    earlier = Window.partitionBy("Customer_ID").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    dated = orders.withColumn("_day", F.to_date("Order_Date"))
    totals = (
        dated.where(F.col("_day").isNotNull())
        .groupBy("Customer_ID", "_day")
        .agg(F.count(F.lit(1)).alias("_orders"), F.sum(returned).alias("_returns"))
        .select(
            "Customer_ID",
            "_day",
            F.sum("_orders").over(earlier).alias("prior_orders"),
            F.sum("_returns").over(earlier).alias("prior_returns"),
        )
    )
    history = dated.join(totals, ["Customer_ID", "_day"], "left").fillna(0, ["prior_orders", "prior_returns"])
    enriched = lookup_join(
        lookup_join(history, products, "Product_ID", ["Category", "Selling_Price", "Discount_Pct"]),
        customers, "Customer_ID", ["Membership_label"],
    )
    return enriched.select(
        "Order_ID",
        "Order_Status",
        F.coalesce("Category", F.lit("unknown")).alias("category"),
        F.coalesce("Membership_label", F.lit("unknown")).alias("membership"),
        F.coalesce("Payment_Mode", F.lit("unknown")).alias("mode"),
        F.log1p(F.greatest(F.coalesce("Total_Amount", F.lit(0.0)), F.lit(0.0))).alias("log_amount"),
        F.log1p(F.greatest(F.coalesce("Selling_Price", F.lit(0.0)), F.lit(0.0))).alias("log_price"),
        F.coalesce(F.col("Discount_Pct").cast("double"), F.lit(0.0)).alias("discount_pct"),
        F.log1p(F.col("prior_orders").cast("double")).alias("log_prior_orders"),
        (F.col("prior_returns") / F.greatest(F.col("prior_orders"), F.lit(1))).cast("double").alias("prior_return_rate"),
        F.coalesce(F.col("Quantity").cast("double"), F.lit(0.0)).alias("quantity"),
        (F.col("Order_Status") == "Returned").cast("double").alias("label"),
    )


def return_risk_model(
    orders: DataFrame, products: DataFrame, customers: DataFrame, model_dir: str | None = None
) -> DataFrame:
    """Logistic regression on settled orders predicting a return; scores the open
    (pending or shipped) orders.  ``holdout_auc`` is measured on held-out settled
    orders."""
    data = settle(order_return_features(orders, products, customers))  # read again by each step
    closed = data.filter(F.col("Order_Status").isin(*CLOSED_STATUSES))
    model = fit_model(
        _classifier(
            ["category", "membership", "mode"],
            ["log_amount", "log_price", "discount_pct", "log_prior_orders", "prior_return_rate", "quantity"],
        ),
        closed.filter(~_holdout("Order_ID")),
        model_dir,
    )
    auc = binary_auc(model.transform(closed.filter(_holdout("Order_ID"))))
    scored = model.transform(data.filter(F.col("Order_Status").isin(*OPEN_STATUSES)))
    return scored.select(
        "Order_ID",
        "Order_Status",
        vector_to_array("probability")[1].alias("return_probability"),
        F.col("prediction").cast("int").alias("predicted_return"),
        auc.alias("holdout_auc"),
    )


def demand_rates(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Per product: units per day over the recent windows ending at the latest order
    day, blended into one forecast daily rate.  One aggregation pass, no per-day rows.

    The latest order day is one value, fetched by a small job before the plan is built,
    so every use of it is a literal rather than a repeated subquery over the orders."""
    reference_day = orders.agg(F.max("Order_Date")).first()[0]
    ref = F.lit(reference_day).cast("date")
    age = F.datediff(ref, F.col("Order_Date"))
    sold = orders.filter(F.col("Product_ID").isNotNull() & F.col("Order_Date").isNotNull())
    rates = sold.groupBy("Product_ID").agg(
        *[
            (F.sum(F.when(age < days, F.greatest(F.col("Quantity"), F.lit(0))).otherwise(0)) / F.lit(days)).alias(f"rate_{days}d")
            for days, _ in RATE_WINDOWS
        ]
    )
    blended = sum(F.col(f"rate_{days}d") * weight for days, weight in RATE_WINDOWS)
    with_rates = products.select("Product_ID", "Product_Name", "Category", "Stock_Quantity", "Reorder_Level").join(
        rates, "Product_ID", "left"
    )
    return with_rates.select(
        "Product_ID", "Product_Name", "Category", "Stock_Quantity", "Reorder_Level",
        F.coalesce(blended, F.lit(0.0)).alias("daily_rate"),
        ref.alias("reference_day"),
    )


def product_demand_forecast(orders: DataFrame, products: DataFrame, horizon: int = FORECAST_DAYS) -> DataFrame:
    """Forecast units per product for each of the next ``horizon`` days after the latest
    order day, from the blended recent daily rate (the rate that replaces a flat
    yearly average in stock cover)."""
    rates = demand_rates(orders, products)
    days = F.sequence(F.lit(1), F.lit(horizon))
    return rates.select("Product_ID", "daily_rate", "reference_day", F.explode(days).alias("day_ahead")).select(
        "Product_ID",
        F.date_add("reference_day", F.col("day_ahead")).alias("forecast_date"),
        F.col("day_ahead").cast("int"),
        F.col("daily_rate").alias("forecast_units"),
    )


def stock_out_date_forecast(orders: DataFrame, products: DataFrame, lead_days: int = REORDER_LEAD_DAYS) -> DataFrame:
    """Run each product's stock down at its forecast daily rate: the day it reaches the
    reorder level and the day it runs out.  ``runs_out_before_reorder`` flags products
    that would run out before a reorder placed at the reorder level arrives
    (``lead_days`` later), or that are out already."""
    rates = demand_rates(orders, products)
    rate = F.col("daily_rate")
    stock = F.col("Stock_Quantity").cast("double")
    left, spare = stock, stock - F.col("Reorder_Level")  # null when unknown, and so are the dates
    to_zero = F.when((rate > 0) & left.isNotNull(), F.greatest(left, F.lit(0.0)) / rate)
    to_reorder = F.when((rate > 0) & spare.isNotNull(), F.greatest(spare, F.lit(0.0)) / rate)
    return rates.select(
        "Product_ID",
        "Product_Name",
        "Category",
        "Stock_Quantity",
        "Reorder_Level",
        "daily_rate",
        F.round(to_zero, 1).alias("days_to_stock_out"),
        F.date_add("reference_day", F.ceil(to_zero).cast("int")).alias("stock_out_date"),
        F.date_add("reference_day", F.ceil(to_reorder).cast("int")).alias("reorder_date"),
        (F.coalesce(stock <= 0, F.lit(False)) | F.coalesce(to_zero - to_reorder < lead_days, F.lit(False))).alias(
            "runs_out_before_reorder"
        ),
    )


def forecast_stock_cover(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Stock cover at the forecast daily demand rate next to the fixed-year rate of the
    stock risk table: days of cover each way and the products whose status changes."""
    rates = demand_rates(orders, products)
    sold = orders.groupBy("Product_ID").agg(F.sum("Quantity").cast("bigint").alias("total_units_sold"))
    joined = rates.join(sold, "Product_ID", "left")
    stock = F.col("Stock_Quantity")
    yearly = F.when(F.col("total_units_sold") > 0, F.round(stock / (F.col("total_units_sold") / F.lit(365)), 0))
    forecast = F.when(F.col("daily_rate") > 0, F.round(stock / F.col("daily_rate"), 0))
    return joined.select(
        "Product_ID",
        "Category",
        "Stock_Quantity",
        "Reorder_Level",
        "daily_rate",
        yearly.alias("days_of_cover_yearly_rate"),
        forecast.alias("days_of_cover_forecast"),
        (F.coalesce(forecast, F.lit(float("inf"))) < F.coalesce(yearly, F.lit(float("inf")))).alias("forecast_shorter"),
    )
