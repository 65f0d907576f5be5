"""Expected spend of made-up customers whose habits are known, and its rules over samples."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from bazaarflow.jobs import lifetime_value as jobs
from bazaarflow.jobs.context import Pipeline
from bazaarflow.plans import lifetime_value as plans

REFERENCE = dt.date(2025, 12, 31)
ORDERS = "Customer_ID long, Order_Date date, Total_Amount double"


@pytest.fixture(scope="module")
def orders(spark):
    """600 rare buyers of small orders, 100 weekly buyers, one bulk buyer with a stray old
    date, and one customer whose only order has no date."""
    draw, rows = np.random.default_rng(1), []

    def add(customer: int, per_year: float, amount: float) -> None:
        for _ in range(draw.poisson(2 * per_year)):
            day = REFERENCE - dt.timedelta(days=int(draw.integers(0, 730)))
            rows.append((customer, day, float(amount * draw.lognormal(0, 0.4))))

    for c in range(600):
        add(c, 1, 100)
    for c in range(1000, 1100):
        add(c, 50, 100)
    add(9000, 4000, 5000)
    rows += [(9000, dt.date(2021, 1, 1), 5000.0), (9001, None, 70.0)]
    return spark.createDataFrame(rows, ORDERS).cache()


def test_each_kind_of_customer_gets_its_own_level(orders):
    values = {r.Customer_ID: r for r in plans.customer_lifetime_value(orders, REFERENCE).collect()}
    assert len(values) == orders.select("Customer_ID").distinct().count()
    rare = np.mean([values[c].expected_spend for c in range(600) if c in values])
    weekly = np.mean([values[c].expected_spend for c in range(1000, 1100)])
    yearly_mean = 100 * np.exp(0.08)
    assert 0.6 * yearly_mean < rare < 2.5 * yearly_mean  # only those who bought at all are known
    assert weekly == pytest.approx(50 * yearly_mean, rel=0.1)
    assert values[9000].expected_spend == pytest.approx(4000 * 50 * yearly_mean, rel=0.15)
    assert values[9001].expected_spend > 0 and values[9001].backtest_spend is None
    assert values[9000].expected_segment == "HIGH VALUE"


def test_later_orders_never_change_a_backtest(orders):
    split = REFERENCE - dt.timedelta(days=365)
    changed = orders.filter((F.col("Order_Date") <= F.lit(split)) | (F.col("Customer_ID") % 3 == 0))
    before = {r.Customer_ID: r.backtest_spend for r in plans.customer_lifetime_value(orders, REFERENCE).collect()}
    after = {r.Customer_ID: r.backtest_spend for r in plans.customer_lifetime_value(changed, REFERENCE).collect()}
    assert any(after.values()) and all(before[c] == pytest.approx(x, rel=1e-9) for c, x in after.items() if x is not None)


def test_odd_histories(spark):
    one = spark.createDataFrame([(1, REFERENCE, 10.0), (2, REFERENCE, 10.0)], ORDERS)
    assert all(r.expected_spend >= 0 for r in plans.customer_lifetime_value(one, REFERENCE).collect())
    undated = spark.createDataFrame([(1, None, 10.0)], ORDERS)
    assert [r.expected_spend for r in plans.customer_lifetime_value(undated, REFERENCE).collect()] == [0.0]
    assert plans.customer_lifetime_value(one.limit(0), REFERENCE).isEmpty()


def test_backtest_beats_the_plain_guess(spark, mid_dir):
    values = jobs.customer_lifetime_value(spark, mid_dir)
    assert values.filter("expected_spend is null or expected_spend < 0").isEmpty()
    errors = Pipeline(spark, mid_dir).store.read("lifetime_value_backtest").first()
    assert errors.customers > 0 and errors.model_error <= errors.plain_error


def test_histories_are_made_once_per_reference_day(spark, orders):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    plans.customer_lifetime_value(orders.mapInArrow(count, orders.schema), REFERENCE).collect()
    assert read.value == 3 * orders.count()  # histories now and a year ago, and the spend of past years
