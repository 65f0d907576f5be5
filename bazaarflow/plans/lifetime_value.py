"""Customer lifetime value: what each customer is expected to spend over the next year.

Two quantities are estimated for each customer, and both borrow from all others where a
customer's own history is short:

* the order rate.  Customers order at random with a rate of their own.  These rates follow
  a mixture of gamma distributions, from a few orders in a lifetime to many a day, whose
  weights are those under which the observed repeat orders are most likely.  A single
  gamma distribution would take a bulk buyer for a busy household and halve their rate;
* the order value.  The mean of a customer's orders is drawn towards that of an average
  customer, the more so the fewer orders there are and the more they vary.  How much is
  judged by the orders' logarithms, so that one buyer of large lots doesn't decide it.

The fit needs only how many customers made so many repeat orders in so much time, a small
table at any scale.
"""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarflow.functions.metrics import exact_sum, spend_segment
from bazaarflow.session import settle

YEAR = 365
GROUPS = 32
SHAPE = 4.0  # of each gamma distribution
NO_DIFFERENCE = 1e6  # weight of the average where customers' order values don't differ


@dataclass(frozen=True)
class SpendModel:
    times: list[float]  # of each group of customers: years in which it makes SHAPE orders
    shares: list[float]  # and its share of all customers
    value: float  # mean order value of an average customer
    weight: float  # how many orders of their own count as much as that mean

    def expected_spend(self, repeats: Column, years: Column, orders: Column, spend: Column) -> Column:
        """Over the next year, given ``repeats`` in the ``years`` since the first order."""
        fit = [(F.lit(math.log(share) + SHAPE * math.log(t)) - (repeats + SHAPE) * F.ln(years + t), (repeats + SHAPE) / (years + t)) for t, share in zip(self.times, self.shares)]
        groups = F.array(*[F.struct(likelihood.alias("log"), rate.alias("rate")) for likelihood, rate in fit])
        # The greatest likelihood is part of the start, so that it is found once and not per group.
        start = F.struct(F.lit(0.0).alias("share"), F.lit(0.0).alias("rate"), F.array_max(groups)["log"].alias("best"))

        def add(total: Column, group: Column) -> Column:
            share = F.exp(group["log"] - total["best"])
            return F.struct((total["share"] + share).alias("share"), (total["rate"] + share * group["rate"]).alias("rate"), total["best"].alias("best"))

        rate = F.aggregate(groups, start, add, lambda total: total["rate"] / total["share"])
        return rate * (spend + self.weight * self.value) / (orders + self.weight)


def fit_order_rates(repeats: np.ndarray, years: np.ndarray, customers: np.ndarray) -> tuple[list[float], list[float]]:
    """``times, shares`` of groups of customers, for ``customers`` per pair of repeats and years.

    The groups' mean rates are spread evenly over all magnitudes; expectation maximisation
    finds their shares."""
    fastest = max(10.0, float((repeats / np.maximum(years, 1 / 12)).max()))
    times = SHAPE / np.geomspace(0.02, 2 * fastest, GROUPS)
    logs = SHAPE * np.log(times) - (repeats[:, None] + SHAPE) * np.log(times + years[:, None])
    likelihood = np.exp(logs - logs.max(axis=1, keepdims=True))
    shares = np.full(GROUPS, 1 / GROUPS)
    for _ in range(500):
        member = likelihood * shares
        shares = customers @ (member / member.sum(axis=1, keepdims=True)) / customers.sum()
    present = shares > 1e-9
    return times[present].tolist(), shares[present].tolist()


def purchase_histories(orders: DataFrame, as_of: dt.date) -> DataFrame:
    """Per customer with a dated order by ``as_of``: ``orders``, ``spend``, the sums ``logs`` and
    ``squares`` of the logarithms of order values, ``repeats`` and the active ``years``.

    These run from the first order, but at most for twice the mean age of the orders: one
    stray old date doesn't make a busy customer look idle for years."""
    amount, age = F.col("Total_Amount"), F.datediff(F.lit(as_of), "Order_Date")
    totals = orders.filter(F.col("Order_Date") <= F.lit(as_of)).groupBy("Customer_ID").agg(
        F.count(F.lit(1)).alias("orders"),
        exact_sum(amount, None).alias("spend"),
        F.sum(F.ln(amount)).alias("logs"),
        F.sum(F.ln(amount) ** 2).alias("squares"),
        (F.least(F.max(age), 2 * F.avg(age)) / YEAR).alias("years"),
    )
    return totals.withColumn("repeats", F.col("orders") - 1)


def fit_spend_model(histories: DataFrame) -> SpendModel:
    months = F.round(F.col("years") * 12)
    counts = np.array(histories.groupBy("repeats", months.alias("months")).agg(F.count(F.lit(1)).alias("n")).orderBy("repeats", "months").collect(), float)
    times, shares = fit_order_rates(counts[:, 0], counts[:, 1] / 12, counts[:, 2])
    orders = F.col("orders")
    n, customers, value, logs, squares, explained, crowding = histories.agg(
        F.sum(orders), F.count(F.lit(1)), F.avg(F.col("spend") / orders), F.sum("logs"), F.sum("squares"), F.sum(F.col("logs") ** 2 / orders), F.sum(orders * orders)
    ).first()
    # Split the variance of the logarithms into that within and that between customers.
    within = max(squares - explained, 0.0) / max(n - customers, 1)
    between = (explained - logs**2 / n - (customers - 1) * within) / max(n - crowding / n, 1)
    weight = min(within / between, NO_DIFFERENCE) if between > 0 else NO_DIFFERENCE
    return SpendModel(times, shares, float(value), float(weight))


def estimate_spend(orders: DataFrame, as_of: dt.date) -> tuple[DataFrame, SpendModel | None]:
    """``Customer_ID, estimate`` for the year after ``as_of``, from orders dated by then."""
    histories = settle(purchase_histories(orders, as_of))  # read by the fit and the estimate
    if histories.isEmpty():
        return histories.select("Customer_ID", F.lit(0.0).alias("estimate")), None
    model = fit_spend_model(histories)
    return histories.select("Customer_ID", model.expected_spend(*map(F.col, ("repeats", "years", "orders", "spend"))).alias("estimate")), model


def customer_lifetime_value(orders: DataFrame, reference: dt.date) -> DataFrame:
    """Expected spend over the year after ``reference`` and its segment for every customer,
    beside last year's spend, what the same method expected of it a year ago
    (``backtest_spend``), and the spend of the year before that (``plain_guess``).

    A customer without a dated order is taken for an average one."""
    start = reference - dt.timedelta(days=YEAR)
    now, model = estimate_spend(orders, reference)
    then, _ = estimate_spend(orders, start)
    average = model.expected_spend(F.lit(0), F.lit(0), F.lit(0), F.lit(0.0)) if model else F.lit(0.0)

    def spent(after: dt.date, until: dt.date) -> Column:
        inside = (F.col("Order_Date") > F.lit(after)) & (F.col("Order_Date") <= F.lit(until))
        return F.coalesce(exact_sum(F.when(inside, F.col("Total_Amount")), None), F.lit(0.0))

    past = orders.groupBy("Customer_ID").agg(
        spent(start, reference).alias("last_year_spend"), spent(start - dt.timedelta(days=YEAR), start).alias("plain_guess")
    )
    joined = past.join(now, "Customer_ID", "left").join(then.withColumnRenamed("estimate", "backtest_spend"), "Customer_ID", "left")
    expected = F.coalesce("estimate", average)
    return joined.select(
        "Customer_ID", expected.alias("expected_spend"), spend_segment(expected).alias("expected_segment"), "last_year_spend", "backtest_spend", "plain_guess"
    )


def backtest_errors(values: DataFrame) -> DataFrame:
    """``customers, model_error, plain_error``: summed absolute differences from last year's spend."""
    tested = values.filter("backtest_spend is not null")

    def error(guess: str) -> Column:
        return F.coalesce(F.sum(F.abs(F.col(guess) - F.col("last_year_spend"))), F.lit(0.0))

    return tested.agg(F.count(F.lit(1)).alias("customers"), error("backtest_spend").alias("model_error"), error("plain_guess").alias("plain_error"))
