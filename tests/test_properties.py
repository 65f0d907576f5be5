"""Properties of the core operators on generated rows: deduplication keeps the per-key
minimum whatever the partitioning (a hot key included), rule counts add up, and stored
tables round-trip."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from bazaarflow.operators.dedup import dedup_by_key
from bazaarflow.operators.quality import DROP, WARN, Rule, drop_invalid, quality_report
from bazaarflow.sources.tables import read_table, save_table, sql_in_namespace

keys = st.one_of(st.none(), st.integers(1, 5))
texts = st.one_of(st.none(), st.sampled_from(["", " a", "a", "b ", "B"]))
amounts = st.one_of(st.none(), st.sampled_from([-1.0, 0.0, 0.5, 2.25, 100.0]))
rows = st.lists(st.tuples(keys, texts, amounts), min_size=1, max_size=40)
SCHEMA = "k bigint, s string, a double"


def _sort_key(value):
    return (value is not None, value if value is not None else 0)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows, parts=st.integers(1, 5))
def test_dedup_keeps_minimum_row_per_key(spark, data, parts):
    df = spark.createDataFrame(data, SCHEMA).repartition(parts)
    got = [tuple(r) for r in dedup_by_key(df, ["k"], ["s", "a"]).collect()]
    best = {}
    for k, s, a in data:
        cand = (s, a)
        if k not in best or tuple(map(_sort_key, cand)) < tuple(map(_sort_key, best[k])):
            best[k] = cand
    assert sorted(got, key=repr) == sorted([(k, s, a) for k, (s, a) in best.items()], key=repr)


def test_dedup_with_a_hot_key(spark):
    # A third of the rows share one key; the survivor is still the smallest row.
    hot = [(7, f"v{i % 50:02d}", float(i)) for i in range(3000)]
    cold = [(i, "x", 1.0) for i in range(1000, 7000)]
    df = spark.createDataFrame(hot + cold, SCHEMA).repartition(6)
    out = dedup_by_key(df, ["k"], ["s", "a"])
    assert out.count() == 1 + len(cold)
    assert tuple(out.filter("k = 7").first()) == (7, "v00", 0.0)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows)
def test_rule_counts_add_up(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    rules = [Rule("has_key", "k IS NOT NULL", DROP), Rule("positive", "a > 0", DROP), Rule("text", "s = 'a'", WARN)]
    report = {r["rule_name"]: (r["passed_rows"], r["failed_rows"]) for r in quality_report(df, rules, "t").collect()}
    assert all(p + f == len(data) for p, f in report.values())
    kept = drop_invalid(df, rules).count()
    assert kept == sum(1 for k, s, a in data if k is not None and a is not None and a > 0)


def test_saved_table_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(1, "a", 1.5), (None, None, None)], SCHEMA)
    save_table(df, "t", "roundtrip", "a test table", {"quality": "silver"}, str(tmp_path))
    save_table(df.filter("k IS NOT NULL"), "t", "roundtrip", "a test table", {"quality": "silver"}, str(tmp_path))
    assert read_table(spark, "t", "roundtrip", str(tmp_path)).count() == 1
    assert sql_in_namespace(spark, "roundtrip", "SELECT count(*) FROM t").first()[0] == 1
    props = {r.key: r.value for r in spark.sql("SHOW TBLPROPERTIES roundtrip.t").collect()}
    assert props["quality"] == "silver"


ORDER_ROWS = st.lists(
    st.tuples(st.integers(1, 6), st.sampled_from(["Delivered", "Returned", "Cancelled"]), st.sampled_from([10.0, 20.5, 99.0])),
    min_size=1,
    max_size=8,
    unique_by=lambda r: r[0],
)
LINES = st.lists(
    st.tuples(
        st.integers(1, 8),  # order id
        st.integers(1, 3),  # day of the file
        st.sampled_from(["s00", "s01"]),  # shard of the file
        st.integers(1, 5),  # line number
        st.sampled_from(["Delivered", "Returned", "Cancelled", "Pending"]),
        st.sampled_from([5.0, 7.25, 100.0]),
    ),
    min_size=1,
    max_size=15,
    unique_by=lambda r: (r[1], r[2], r[3]),
)


def _orders_frame(spark, rows):
    from bazaarflow.plans.updates import ORDER_COLUMNS

    data = [(oid, 1, 2, None, 1, 1.0, 0.0, 0.0, 0.0, total, status, "UPI") for oid, status, total in rows]
    schema = (
        "Order_ID bigint, Customer_ID bigint, Product_ID bigint, Order_Date date, Quantity int, Unit_Price double, "
        "Discount_Amount double, Tax_Amount double, Shipping_Charge double, Total_Amount double, Order_Status string, "
        "Payment_Mode string"
    )
    return spark.createDataFrame(data, schema).select(*ORDER_COLUMNS)


def _lines_frame(spark, lines):
    import datetime as dt

    data = [
        (f"orders_2026010{day}_{shard}.csv", line, dt.date(2026, 1, day), dt.datetime(2026, 1, day, 12),
         oid, 1, 2, None, 1, 1.0, 0.0, 0.0, 0.0, total, status, "UPI")
        for oid, day, shard, line, status, total in lines
    ]
    schema = (
        "file_name string, line_no bigint, batch_date date, received_at timestamp, Order_ID bigint, Customer_ID bigint, "
        "Product_ID bigint, Order_Date date, Quantity int, Unit_Price double, Discount_Amount double, "
        "Tax_Amount double, Shipping_Charge double, Total_Amount double, Order_Status string, Payment_Mode string"
    )
    return spark.createDataFrame(data, schema)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(orders=ORDER_ROWS, lines=LINES, cut=st.integers(0, 15), reverse=st.booleans())
def test_merge_is_order_independent_and_idempotent(spark, orders, lines, cut, reverse):
    from bazaarflow.plans.updates import ORDER_COLUMNS, merge_order_updates, versioned_orders

    base = versioned_orders(_orders_frame(spark, orders))
    everything = merge_order_updates(base, _lines_frame(spark, lines))
    first, second = lines[:cut], lines[cut:]
    if reverse:
        first, second = second, first
    stepwise = base
    for part in (first, second, first):  # the first part applied again, as after a restart
        if part:
            stepwise = merge_order_updates(stepwise, _lines_frame(spark, part))
    want = sorted(tuple(r) for r in everything.select(*ORDER_COLUMNS).collect())
    assert sorted(tuple(r) for r in stepwise.select(*ORDER_COLUMNS).collect()) == want
    # Brute force: per order, the line with the greatest (day, file, line) wins over the base row.
    expected = {oid: (status, total) for oid, status, total in orders}
    for oid, day, shard, line, status, total in sorted(lines, key=lambda r: (r[1], r[2], r[3])):
        expected[oid] = (status, total)
    assert {r[0]: (r[10], r[9]) for r in want} == expected
