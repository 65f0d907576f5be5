"""CSV exports with the headers the upstream spreadsheets produce: units, padding and
blank headers.  All rows here are made up for the test."""

import csv

import pytest
from pyspark.sql import functions as F

from bazaarflow.__main__ import main
from bazaarflow.jobs import csv_exports, pipeline, updates
from bazaarflow.plans.profile import column_profile
from bazaarflow.sources import exports
from bazaarflow.sources.exports import FORMAT_SETTING, read_csv, read_raw, write_csv
from bazaarflow.sources.tables import read_table

CUSTOMERS = (
    ["Customer_ID", "Name", "Age", "Gender", "City", "State", "Membership_label", "Loyalty_Points", "Preferred_Device"],
    [["1000000000001", "Asha Rao", "34", " Female", " Pune ", "MH ", " Gold", "120", "Android Mobile"],
     ["1000000000001", "Asha Rao", "34", " Female", " Pune ", "MH ", " Gold", "120", "Android Mobile"],
     ["1000000000002", "Ravi K", "", "Male", "", "KA", "Basic", "x", "desktop"],
     ["", "No Id", "40", "Male", "Delhi", "DL", "Basic", "1", "Tablet"]],
)
PRODUCTS = (
    ["Product_ID", "Product_Name", "Category", "Brand", "Selling_Price", "Discount_%", "Profit Margin",
     "Stock_Quantity (nos.)", "Reorder_Level", "Launch_Date", "Product_Status"],
    [["2000000000001", "Desk Lamp", " Home ", "Lumo", "499.0", "10", "0.2", "12", "10", "45292.5", "Active"],
     ["2000000000002", "Bat", "Sports", "Swing", "0", "0", "0.1", "5", "", "45000", "Active"]],
)
ORDERS = (
    ["Order_ID", "Customer_ID", "Product_ID", "Order_Date", "Quantity (nos.)", "Unit_Price", "Discount_Amount",
     "Tax_Amount", "Shipping_Charge", "Total_Amount", "Order_Status", "Payment_Mode"],
    [["3000000000001", "1000000000001", "2000000000001", "45300", "2", "499.0", "99.8", "89.82", "50", "1038.02",
      "Delivered ", " UPI"],
     ["3000000000002", "1000000000002", "2000000000001", "45301.75", "1", "499.0", "0", "89.82", "0", "588.82",
      "returned", "COD"],
     ["3000000000003", "1000000000009", "2000000000009", "45302", "0", "10", "0", "0", "0", "-1", "Pending", "COD"]],
)
PAYMENTS = (
    ["Payment_ID", "Order_ID", "Payment_Mode", "Payment_Status", "Payment_Date", " Transaction_Fee ", " Refund_Amount ",
     "Refund_Date", "Remarks", "_c9", "_c10", "_c11", "_c12"],
    [["4000000000001", "3000000000001", "UPI", " Success", "07-01-2024", " ₹ 2.50 ", "₹0.00", "NA", "", "", "", "", ""],
     ["4000000000002", "3000000000002", "COD", "Failed", "5-1-2024", "₹1,234.00", "₹1,00,000.00", "09-01-2024", "late",
      "", "", "", ""]],
)


@pytest.fixture(scope="module")
def csv_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("csv_exports")
    for name, (header, rows) in {
        "raw_customers": CUSTOMERS, "raw_products": PRODUCTS, "raw_orders": ORDERS, "raw_payments": PAYMENTS,
    }.items():
        with open(folder / f"{name}.csv", "w", newline="", encoding="utf-8") as f:
            writer = csv.writer(f)
            writer.writerow(header)
            writer.writerows(rows)
    return str(folder)


def test_csv_reads_keep_text_and_map_headers(spark, csv_dir):
    orders = read_raw(spark, csv_dir, "raw_orders", "csv")
    assert "Quantity_nos" in orders.columns and dict(orders.dtypes)["Order_ID"] == "bigint"
    first = orders.orderBy("Order_ID").first()
    assert first["Order_Status"] == "Delivered " and first["Payment_Mode"] == " UPI"
    customers = read_raw(spark, csv_dir, "raw_customers", "csv")
    bad = customers.filter(F.col("Name") == "Ravi K").first()
    # An empty CSV field reads as null, as Spark's CSV reader does by default.
    assert bad["Age"] is None and bad["Loyalty_Points"] is None and bad["City"] is None


def test_refresh_from_csv(spark, csv_dir):
    counts = {r[0]: r[1] for r in pipeline.full_refresh(spark, csv_dir, database="csv_refresh", fmt="csv").collect()}
    assert counts["bronze_customers"] == 4 and counts["silver_customers"] == 1
    assert counts["silver_products"] == 1 and counts["silver_orders"] == 2 and counts["silver_payments"] == 2
    bronze_payments = read_table(spark, "bronze_payments", "csv_refresh")
    assert bronze_payments.columns[:8] == [
        "Payment_ID", "Order_ID", "Payment_Mode", "Payment_Status", "Payment_Date", "Transaction_Fee", "Refund_Amount",
        "Refund_Date",
    ]
    assert not [c for c in bronze_payments.columns if "c9" in c or "c12" in c]
    pay = {r["Payment_ID"]: r for r in read_table(spark, "silver_payments", "csv_refresh").collect()}
    assert pay[4000000000001]["Transaction_Fee"] == 2.5 and pay[4000000000001]["Payment_Status"] == "Success"
    assert pay[4000000000002]["Refund_Amount"] == 100000.0 and pay[4000000000002]["Payment_Date"] is None
    products = read_table(spark, "silver_products", "csv_refresh").first()
    assert (products["Category"], products["Stock_Quantity"], products["Discount_Pct"]) == ("Home", 12, 10)


# Values that a careless dialect cuts, joins or trims; made up for the test.
AWKWARD = ["a,b", 'say "hi"', '"', '""', "back\\slash", "ends with \\", "two\nlines", "carriage\r\nreturn", "  padded ", " ", "#first", "देवनागरी", "'", "a\tb"]


def test_awkward_values_survive_a_round_trip(spark, tmp_path):
    rows = [(k, text, text) for k, text in enumerate(AWKWARD)] + [(99, None, "x"), (100, "", "y")]
    write_csv(spark.createDataFrame(rows, "id long, `a b` string, other string").repartition(3), str(tmp_path / "t.csv"))
    back = read_csv(spark, str(tmp_path / "t.csv"))
    assert back.columns == ["id", "a b", "other"]
    assert sorted(map(tuple, back.collect())) == [*rows[:-2], (99, None, "x"), (100, None, "y")]


def test_types_of_a_delivery_come_from_its_values(spark, csv_dir):
    profile = {(r.table_name, r.column_name): tuple(r)[2:] for r in csv_exports.load_csv_exports(spark, csv_dir, "delivered").collect()}
    assert profile["bronze_customers", "Customer_ID"] == ("bigint", 4, 3, 2)
    assert profile["bronze_customers", "Loyalty_Points"] == ("string", 4, 4, 3)  # one of them is a word
    assert profile["bronze_orders", "Quantity"] == ("int", 3, 3, 3)
    assert profile["bronze_products", "Selling_Price"] == ("double", 2, 2, 2)
    assert ("bronze_payments", "_c9") not in profile and profile["bronze_payments", "Transaction_Fee"][0] == "string"


def test_profile_counts_nulls_empty_text_and_zeros(spark):
    rows = [(None, "", -0.0), (None, "a", 0.0), (None, "a ", None)]
    df = spark.createDataFrame(rows, "`no.ne` int, word string, number double")
    want = [("no.ne", "int", 3, 0, 0), ("word", "string", 3, 2, 2), ("number", "double", 3, 2, 1)]
    assert sorted(map(tuple, column_profile(df).collect())) == sorted(want)
    assert [tuple(r)[2:] for r in column_profile(df.limit(0)).collect()] == [(0, 0, 0)] * 3


def test_every_job_follows_the_session_format(spark, csv_dir, small_dir, tmp_path):
    for name in ("raw_orders", "raw_order_updates", "raw_customers", "raw_products", "raw_payments"):
        write_csv(spark.read.parquet(f"{small_dir}/{name}.parquet"), str(tmp_path / f"{name}.csv"))
    spark.conf.set(FORMAT_SETTING, "csv")
    try:
        merged = updates.incremental_order_upsert(spark, str(tmp_path), "merged_csv").drop("_silver_processed_at").collect()
    finally:
        spark.conf.unset(FORMAT_SETTING)
    want = updates.incremental_order_upsert(spark, small_dir, "merged_parquet").drop("_silver_processed_at").collect()
    assert sorted(map(repr, merged)) == sorted(map(repr, want))


def test_the_command_line_sets_the_format(spark, csv_dir, monkeypatch, capsys):
    monkeypatch.setattr(type(spark), "stop", lambda self: None)
    try:
        assert main(["run", "order_status_summary", "--raw-dir", csv_dir, "--format", "csv"]) == 0
    finally:
        spark.conf.unset(FORMAT_SETTING)
    assert "Delivered" in capsys.readouterr().out


def test_large_exports_are_written_as_several_files(spark, tmp_path, monkeypatch):
    """One task reads a whole file, so a file's size must not grow with the export."""
    monkeypatch.setattr(exports, "FILE_ROWS", 100)
    path = tmp_path / "many.csv"
    write_csv(spark.range(950).coalesce(1).withColumn("note", F.lit("a,\n\"b\"")), str(path))
    assert len(list(path.glob("*.csv"))) == 10
    back = read_csv(spark, str(path))
    assert (back.count(), back.distinct().count(), back.where("note = 'a,\n\"b\"'").count()) == (950, 950, 950)
