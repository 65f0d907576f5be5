"""Waits, sequences, sketches, unusual days, order versions and identity matches, against
reference SQL or brute force.  Small tables here are made up for the tests."""

import datetime as dt
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from bazaarflow.jobs import analytics
from bazaarflow.jobs.context import Pipeline
from bazaarflow.plans import approximate, customers, identity, mining, payments, sales
from tests.sqlcheck import differences

ORDERS = "Customer_ID long, Product_ID long, Order_Date date"
START = dt.date(2024, 1, 1)


def day(n: int) -> dt.date:
    return START + dt.timedelta(days=int(n))


@pytest.fixture(params=["small", "odd"])
def raw_dir(request, small_dir):
    return small_dir if request.param == "small" else request.getfixturevalue("odd_dir")


@pytest.mark.parametrize(
    "query", [analytics.payments_with_order_version, analytics.time_to_next_order, analytics.unusual_sales_days], ids=lambda f: f.__name__
)
def test_matches_reference_sql(spark, raw_dir, query):
    assert differences(query(spark, raw_dir), raw_dir, query.__name__) is None


def test_the_last_version_of_a_day_counts(spark):
    versions = [(1, 1, None, "Pending", 5.0), (1, 2, day(3), "Shipped", 5.0), (1, 3, day(3), "Returned", 6.0), (2, 1, day(9), "Pending", 1.0)]
    versions = spark.createDataFrame(versions, "Order_ID long, version_no int, valid_from date, Order_Status string, Total_Amount double")
    rows = [(1, 1, day(2), day(3), 1.0), (2, 1, None, day(50), 1.0), (3, 2, day(8), day(9), 1.0), (4, 7, day(8), None, None)]
    paid = spark.createDataFrame(rows, "Payment_ID long, Order_ID long, Payment_Date date, Refund_Date date, Refund_Amount double")
    got = {r.Payment_ID: (r.paid_version, r.paid_status, r.refund_version, r.refund_total) for r in payments.payments_with_order_version(paid, versions).collect()}
    assert got == {1: (1, "Pending", 3, 6.0), 2: (None, None, 3, 6.0), 3: (None, None, 1, 1.0), 4: (None,) * 4}


def test_open_waits_stay_in_the_curve(spark):
    # Waits: 2 ended and 5 open (customer 1), 7 ended and 0 open (customer 2), 6 open (customer 3).
    rows = [(1, 1, day(0)), (1, 2, day(2)), (1, 2, day(2)), (2, 1, day(0)), (2, 1, day(7)), (3, 1, day(1)), (3, 1, None)]
    members = spark.createDataFrame([(1, "Gold"), (2, "Gold"), (3, "Gold")], "Customer_ID long, Membership_label string")
    got = sorted(map(tuple, customers.time_to_next_order(spark.createDataFrame(rows, ORDERS), members).collect()))
    assert got == [("Gold", 2, 4, 1, 0.75), ("Gold", 7, 1, 1, 0.0)]


def follows(days: dict, steps: tuple) -> bool:
    """Whether ``days`` (day -> categories) hold the steps in order, each on a later day."""
    at = iter(sorted(days))
    return all(any(step in days[d] for d in at) for step in steps)


def test_sequences_match_brute_force(spark):
    draw = np.random.default_rng(7)
    rows = [(int(draw.integers(40)), int(draw.integers(5)), day(draw.integers(12))) for _ in range(260)] + [(99, k % 5, day(k)) for k in range(40)] + [(3, 77, day(1))]
    names = {0: "A", 1: "B", 2: "C", 3: "C", 4: None}
    products = spark.createDataFrame(list(names.items()), "Product_ID long, Category string")
    histories = {}
    for customer, product, date in rows:
        if names.get(product):
            histories.setdefault(customer, {}).setdefault(date, set()).add(names[product])
    least = max(10, 0.25 * len(histories))
    want, length = {(): len(histories)}, 0
    while any(len(steps) == length for steps in want):
        length += 1
        for steps in itertools.product("ABC", repeat=length):
            support = sum(follows(days, steps) for days in histories.values())
            if support >= least:
                want[steps] = support
    got = mining.category_purchase_sequences(spark.createDataFrame(rows, ORDERS), products, min_support_pct=25).collect()
    assert length > 3 and {tuple(r.categories): r.support for r in got} == {steps: n for steps, n in want.items() if steps}
    assert all(r.next_share == pytest.approx(r.support / want[tuple(r.categories[:-1])]) for r in got)
    assert mining.category_purchase_sequences(spark.createDataFrame(rows[:3], ORDERS), products).isEmpty()


def test_period_estimates_are_close_and_need_the_sketches_only(spark):
    draw = np.random.default_rng(3)
    rows = [(int(draw.zipf(1.3)) % 20_000, 1, day(draw.integers(0, 500))) for _ in range(60_000)] + [(1, 1, day(900)), (2, 1, None)]
    orders = spark.createDataFrame(rows, ORDERS).cache()
    sketches = spark.createDataFrame(approximate.daily_buyer_sketches(orders).collect(), "order_date date, buyers binary")
    got = {(r.end_date, r.period_days): r.approx_customers for r in approximate.buyers_by_period(sketches).collect()}
    by_day = {}
    for customer, _, date in rows:
        if date:
            by_day.setdefault(date, set()).add(customer)
    assert set(got) == {(d, n) for d in by_day for n in (7, 30, 365)}
    for end, n in list(got)[::7] + [(day(900), 7), (day(900), 365)]:
        exact = len(set().union(*[by_day.get(end - dt.timedelta(days=k), set()) for k in range(n)]))
        assert abs(got[end, n] - exact) <= (2 if exact < 40 else 0.05 * exact)


def test_a_late_order_renews_only_its_own_day(spark, small_dir, monkeypatch):
    analytics.buyers_by_period(spark, small_dir)
    store = Pipeline(spark, small_dir).store
    before = {r.order_date: (r.digest, bytes(r.buyers)) for r in store.read("daily_buyers").collect()}
    orders = Pipeline(spark, small_dir).silver("orders")
    late = max(before) - dt.timedelta(days=3)
    more = orders.unionByName(orders.limit(1).withColumns({"Customer_ID": F.lit(77).cast("long"), "Order_Date": F.lit(late)}))
    real = Pipeline.silver
    monkeypatch.setattr(Pipeline, "silver", lambda self, table: more if table == "orders" else real(self, table))
    analytics.buyers_by_period(spark, small_dir)
    after = {r.order_date: (r.digest, bytes(r.buyers)) for r in Pipeline(spark, small_dir).store.read("daily_buyers").collect()}
    assert [d for d in after if after[d] != before.get(d)] == [late]


def test_planted_days_are_found(spark):
    draw = np.random.default_rng(5)
    counts = {n: int(20 + n * 0.1 + 5 * (n % 7 == 0) + draw.integers(-2, 3)) for n in range(200)}
    counts |= {90: 200, 91: 0}
    rows = [(1, 1, day(n)) for n, count in counts.items() for _ in range(count)]
    products = spark.createDataFrame([(1, "Toys")], "Product_ID long, Category string")
    found = sales.unusual_sales_days(spark.createDataFrame(rows, ORDERS), products).collect()
    assert {(r.order_date, r.order_count) for r in found} == {(day(90), 200), (day(91), 0)}


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return len(b) - len(a) <= 1 and a[same + (len(a) == len(b)) :] == b[same + 1 :]


def test_identity_matches_equal_brute_force(spark):
    draw = np.random.default_rng(11)
    # Made-up names over few letters, so that many are close.
    names = ["".join(draw.choice(list("abé म"), size=draw.integers(1, 6))) for _ in range(250)] + ["x" * 400, "x" * 401, "X" * 399 + "y", None, "  ", "Ana  B", " ana b "]
    rows = [(k, int(draw.integers(20, 26)) if k % 9 else None, [" Pune", "pune ", "Delhi", None, ""][k % 5], name) for k, name in enumerate(names)]
    rows += [(1000 + k, 40, "Agra", name) for k, name in enumerate(names[-7:])]
    tidy = [(k, age, " ".join((city or "").lower().split()), " ".join((name or "").lower().split(" ")).strip(" ")) for k, age, city, name in rows]
    tidy = [(k, age, city, " ".join(part for part in name.split(" ") if part)) for k, age, city, name in tidy]
    want = set()
    for (a, age_a, city_a, name_a), (b, age_b, city_b, name_b) in itertools.combinations(tidy, 2):
        if name_a and name_b and city_a and city_a == city_b and age_a is not None and age_b is not None and abs(age_a - age_b) <= 1:
            if name_a == name_b or one_edit(name_a, name_b):
                want.add((a, b, int(name_a != name_b)))
    df = spark.createDataFrame(rows, "Customer_ID long, Age int, City string, Name string")
    got = [tuple(r) for r in identity.customer_identity_matches(df).collect()]
    assert len(got) == len(set(got)) and set(got) == want and len(want) > 50


def test_identity_matches_are_found_without_sorting_out_repeats(spark):
    """Every pair comes from one place, so that pairs needn't be shuffled to drop repeats."""
    names = ["".join(letters) for n in range(1, 6) for letters in itertools.product("ab", repeat=n)]
    rows = [(k, 24 + k % 2, "Pune", name) for k, name in enumerate(names + names[::3])]
    found = identity.customer_identity_matches(spark.createDataFrame(rows, "Customer_ID long, Age int, City string, Name string"))
    want = {(a[0], b[0], int(a[3] != b[3])) for a, b in itertools.combinations(rows, 2) if a[3] == b[3] or one_edit(a[3], b[3])}
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == want
    assert "Aggregate" not in found._jdf.queryExecution().optimizedPlan().toString()
