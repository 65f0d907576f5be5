import pytest

from bazaarflow.jobs import analytics, stored_reports, updates
from bazaarflow.plans import payments as payment_plans
from bazaarflow.plans import gold, silver
from bazaarflow.plans import updates as update_plans
from tests.sqlcheck import differences


@pytest.fixture(params=["small", "odd"])
def raw_dir(request, small_dir):
    return small_dir if request.param == "small" else request.getfixturevalue("odd_dir")


@pytest.mark.parametrize(
    "query",
    [analytics.payment_retry_success, analytics.order_settlement_exceptions, updates.order_version_history],
    ids=lambda f: f.__name__,
)
def test_matches_reference_sql(spark, raw_dir, query):
    assert differences(query(spark, raw_dir), raw_dir, query.__name__) is None


def test_retries_follow_a_failed_first_attempt(spark):
    attempts = [  # made-up attempts: order, payment, mode, status, day
        (1, 1, "UPI", "Failed", "2024-01-01"),
        (1, 2, "Card", "Success", "2024-01-02"),
        (2, 3, "UPI", "Failed", "2024-01-05"),
        (2, 4, "UPI", "Failed", None),
        (3, 5, "UPI", "Failed", "2024-01-09"),
        (3, 6, "UPI", "Success", "2024-01-08"),
        (4, 7, None, "Failed", None),
    ]
    rows = spark.createDataFrame(attempts, "Order_ID long, Payment_ID long, Payment_Mode string, Payment_Status string, day string")
    rows = rows.selectExpr("*", "cast(day as date) as Payment_Date")
    got = {tuple(r) for r in payment_plans.payment_retry_success(rows).collect()}
    assert got == {("UPI", 2, 2, 1, 0.5), (None, 1, 0, 0, 0.0)}


def test_latest_versions_are_the_merged_orders(spark, small_dir):
    history = updates.order_version_history(spark, small_dir, "history_test")
    current = history.where("is_current").select(*update_plans.ORDER_COLUMNS)
    merged = updates.incremental_order_upsert(spark, small_dir, "history_test").select(*update_plans.ORDER_COLUMNS)
    assert current.exceptAll(merged).isEmpty() and merged.exceptAll(current).isEmpty()
    assert updates.order_version_history(spark, small_dir, "history_test").count() == history.count()


def test_both_namespaces_share_the_cleaned_tables(spark, small_dir, tmp_path, monkeypatch):
    cleaned = []
    for table, clean in silver.CLEANERS.items():
        monkeypatch.setitem(silver.CLEANERS, table, lambda bronze, table=table, clean=clean: cleaned.append(table) or clean(bronze))
    stored_reports.reports_by_namespace(spark, small_dir, str(tmp_path))
    assert sorted(cleaned) == sorted(silver.CLEANERS)


def test_payments_are_summarised_once_for_both_namespaces(spark, small_dir, tmp_path, monkeypatch):
    made, build = [], gold.gold_payment_analytics
    monkeypatch.setattr(gold, "gold_payment_analytics", lambda *args: made.append(args) or build(*args))
    stored_reports.reports_by_namespace(spark, small_dir, str(tmp_path))
    before, after = (spark.read.parquet(str(path)) for path in sorted(tmp_path.glob("*/gold_payment_analytics/*")))
    assert len(made) == 1 and before.columns == after.columns
    assert not before.isEmpty() and before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty()


def test_reports_read_the_chosen_namespace(spark, small_dir):
    figures = stored_reports.reports_by_namespace(spark, small_dir)
    assert figures.count() == figures.select("report_name", "item", "measure").distinct().count()
    assert {r[0] for r in figures.select("report_name").distinct().collect()} == set(stored_reports.REPORTS)
    assert figures.where("report_name = 'payment_failure_rates' and not before_value <=> after_value").isEmpty()
    assert not figures.where("not before_value <=> after_value").isEmpty()
    with pytest.raises(LookupError):
        stored_reports.stored_report(spark, "top_cities", "namespace_without_tables")
