"""The stored report history against reports made from the lines known on each day."""

import datetime as dt
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarflow.jobs import report_history
from bazaarflow.jobs.context import Pipeline
from bazaarflow.jobs.pipeline import REPORTS
from bazaarflow.operators.dedup import dedup_by_key
from bazaarflow.plans import gold, silver, updates
from bazaarflow.plans import report_history as history
from bazaarflow.plans.report_history import report_rows
from bazaarflow.sources.parts import PartedTable
from bazaarflow.sources.tables import TableStore


def figures(rows: DataFrame) -> dict:
    return {(r.report_name, r.item, r.measure): r.value for r in rows.collect()}


def reports_known_on(spark, raw_dir: str, day: dt.date) -> dict:
    """All seven reports over orders merged with the lines received by ``day``."""
    p = Pipeline(spark, raw_dir)
    lines = p.updates().filter(updates.utc_day("received_at") <= F.lit(day))
    merged = updates.merge_order_updates(updates.versioned_orders(p.silver("orders")), updates.clean_update_lines(lines))
    orders, customers, products = merged.select(*updates.ORDER_COLUMNS), p.silver("customers"), p.silver("products")
    tables = {
        "gold_revenue_by_category_city": gold.gold_revenue_by_category_city(orders, products, customers),
        "gold_customer_performance": gold.gold_customer_performance(orders, customers),
        "gold_payment_analytics": gold.gold_payment_analytics(p.silver("payments")),
        "gold_stock_risk": gold.gold_stock_risk(products, orders),
    }
    return figures(reduce(DataFrame.unionByName, [report_rows(build(tables[table]), name) for name, (table, build) in REPORTS.items()]))


def test_each_day_shows_what_was_known_then(spark, odd_dir):
    rows = report_history.stored_report_history(spark, odd_dir, database="history_by_day").cache()
    days = [r[0] for r in rows.select("run_date").distinct().orderBy("run_date").collect()]
    assert days == [r[0] for r in Pipeline(spark, odd_dir).updates().select(updates.utc_day("received_at").alias("d")).distinct().orderBy("d").collect()]
    for day in (days[0], days[len(days) // 2], days[-1]):
        got, want = figures(rows.filter(F.col("run_date") == day)), reports_known_on(spark, odd_dir, day)
        assert got.keys() == want.keys()
        assert all(got[k] == want[k] or got[k] == pytest.approx(want[k], abs=0.011) for k in want)


def test_running_a_day_again_replaces_only_that_day(spark, small_dir):
    first, second, third = (dt.date(2026, 2, k) for k in (1, 2, 3))
    database = "history_rerun"
    report_history.stored_report_history(spark, small_dir, [first, second], database)
    table = PartedTable(TableStore(spark, database), report_history.HISTORY, "run_date")
    versions = dict(table.parts().collect())
    again = report_history.stored_report_history(spark, small_dir, [second, third], database)
    assert {r[0] for r in again.select("run_date").distinct().collect()} == {second, third}
    renewed = dict(table.parts().collect())
    assert renewed[first] == versions[first] and renewed[second] > versions[second] and third in renewed
    changes = report_history.report_changes(spark, small_dir, first, third, database)
    assert changes.count() > 0 and changes.filter("change is null and before_value is not null and after_value is not null").isEmpty()


def test_exported_orders_are_not_shuffled_with_the_lines(spark, small_dir):
    """Only update lines are put in order of arrival; exported orders look up their first line."""
    p = Pipeline(spark, small_dir)
    orders = history.orders_by_arrival(p.silver("orders"), updates.clean_update_lines(p.updates()))
    branches = orders._jdf.queryExecution().optimizedPlan().children()
    exported = branches.apply(0).toString()
    assert branches.size() == 2 and "Window" not in exported


def test_rows_of_all_days_are_stored_without_sorting_them(spark, small_dir, monkeypatch):
    plans = []
    monkeypatch.setattr(PartedTable, "replace", lambda self, rows, days: plans.append(rows._jdf.queryExecution().optimizedPlan().toString()))
    monkeypatch.setattr(PartedTable, "read", lambda self: spark.createDataFrame([], report_history.SCHEMA))
    report_history.stored_report_history(spark, small_dir, database="history_plan")
    assert len(plans) == 1 and "Sort [run_date" not in plans[0]


def test_shared_steps_are_made_once(spark, small_dir, monkeypatch):
    """Customers are cleaned once, and only the stock totals come straight from the changes."""
    leaves = []

    def note_leaves(self, rows, days):
        found = rows._jdf.queryExecution().withCachedData().collectLeaves()
        leaves.extend((found.apply(k).nodeName(), found.apply(k).output().toString()) for k in range(found.size()))

    monkeypatch.setattr(PartedTable, "replace", note_leaves)
    monkeypatch.setattr(PartedTable, "read", lambda self: spark.createDataFrame([], report_history.SCHEMA))
    report_history.stored_report_history(spark, small_dir, database="history_shared")
    kept = [output for name, output in leaves if name.startswith("InMemoryRelation")]
    read = [output for name, output in leaves if not name.startswith("InMemoryRelation")]
    assert read and not any("City#" in output for output in read)
    assert sum("sign#" in output for output in kept) == 1


def test_columns_left_out_of_cleaning_do_not_decide_which_line_is_kept(spark):
    # Lines made up for this test: repeated keys that differ early, late or nowhere, and nulls.
    lines = [
        (1, 7, "Card", "Failed", "b"), (1, 7, "Card", "Failed", "a"), (1, 7, "Card", None, "c"),
        (2, 8, "UPI", "Success", None), (2, 5, "UPI", "Failed", "z"), (3, None, "UPI", "Success", "a"), (None, 9, "Card", "Failed", "a"),
    ]
    names = ["Payment_ID", "Order_ID", "Payment_Mode", "Payment_Status", "Remarks"]
    bronze = spark.createDataFrame(lines, "Payment_ID long, Order_ID long, Payment_Mode string, Payment_Status string, Remarks string")
    fewer = silver.deciding_columns(bronze, "payments", ["Payment_Status"])
    assert fewer.filter("Remarks is not null").isEmpty() and fewer.columns == names

    def kept(rows: DataFrame) -> list:
        one_per_key = silver.validated(dedup_by_key(rows, ["Payment_ID"], names[1:]), "payments")
        return sorted(one_per_key.select("Payment_ID", "Order_ID", "Payment_Mode", "Payment_Status").collect())

    assert kept(fewer) == kept(bronze) == [(1, 7, "Card", None), (2, 5, "UPI", "Failed")]


def test_a_write_that_was_never_published_is_not_read(spark, monkeypatch):
    table = PartedTable(TableStore(spark, "history_stopped"), "figures", "day")
    day, other = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    assert table.parts().isEmpty()
    schema = "day date, value int"
    table.replace(spark.createDataFrame([(day, 1), (other, 2)], schema), [day, other])


    rows = spark.createDataFrame([(day, 9)], schema)
    with monkeypatch.context() as patched:
        patched.setattr(table, "spark", None)  # files are written, the record isn't
        with pytest.raises(AttributeError):
            table.replace(rows, [day])
    assert sorted(table.read().collect()) == [(day, 1), (other, 2)]
    table.replace(rows.limit(0), [day])
    assert table.read().collect() == [(other, 2)]
