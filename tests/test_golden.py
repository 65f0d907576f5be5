"""A hand-sized pipeline case with every edge the rules care about, and the scalar
edge cases of the column helpers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bazaarflow.functions import (
    label_by_keyword,
    parse_currency,
    parse_date,
    parse_optional_date,
    round_half_up,
    serial_to_date,
    spend_segment,
    stock_risk_flag,
    stock_status,
    trim_text,
)
from bazaarflow.plans import bronze, gold, reports, silver
from bazaarflow.schemas import RAW_CUSTOMERS, RAW_ORDERS, RAW_PAYMENTS, RAW_PRODUCTS

C1, C2, C3 = 1000000000001, 1000000000002, 1000000000003
P1, P2, P3, P4 = 2000000000001, 2000000000002, 2000000000003, 2000000000004
O1, O2, O3, O4, O5, O9 = (3000000000000 + i for i in (1, 2, 3, 4, 5, 9))


@pytest.fixture(scope="module")
def layers(spark):
    customers = spark.createDataFrame(
        [
            (C1, "Asha", 18, "F", " Pune ", "MH", "Gold", 10, "Mobile"),
            (C1, "Asha", 18, "F", " Pune ", "MH", "Gold", 10, "Mobile"),  # exact duplicate
            (C2, "Ravi", 17, "M", "Pune", "MH", "Basic", 5, "Desktop"),  # under age: warned, kept
            (C3, "Meena", 40, "F", None, "KA", "Basic", 7, None),  # no city: dropped
        ],
        RAW_CUSTOMERS,
    )
    products = spark.createDataFrame(
        [
            (P1, "Lamp", "Home", "B", 10.0, 5, 0.1, 10, 10, 45292.9, "Active"),  # at reorder level
            (P2, "Rug", "Home", "B", 10.0, 5, 0.1, 15, 10, 45292.0, "Active"),  # 1.5 x reorder
            (P3, "Bat", "Sports", "B", 10.0, 5, 0.1, 5, 10, 45292.0, "Active"),  # never sold
            (P4, "Ball", "Sports", "B", 0.0, 5, 0.1, 99, 10, 45292.0, "Active"),  # zero price: dropped
        ],
        RAW_PRODUCTS,
    )
    orders = spark.createDataFrame(
        [
            (O1, C1, P1, 45292.0, 2, 1.0, 6000.0, 0.0, 0, 400000.0, "Delivered", "UPI"),
            (O2, C1, P2, 45292.0, 2, 1.0, 0.0, 0.0, 0, 100000.0, "Returned", "UPI"),
            (O3, C2, P1, 45292.0, 1, 1.0, 0.0, 0.0, 0, 100000.0, "Cancelled", "UPI"),
            (O4, C3, P1, 45292.0, 1, 1.0, 6000.0, 0.0, 0, 600000.0, "Delivered", "UPI"),
            (O5, C2, P3, 45292.0, 1, 1.0, 0.0, 0.0, 0, 0.0, "Delivered", "UPI"),  # zero total: dropped
        ],
        RAW_ORDERS,
    )
    payments = spark.createDataFrame(
        [
            (4000000000001, O1, "UPI", "Success", "01-01-2024", "₹1.00", "₹0.00", "NA", None, None, None, None, None),
            (4000000000002, O2, "UPI", "Failed", "01-01-2024", "₹1.00", "₹1,00,000.00", "05-01-2024", None, None, None, None, None),
            (4000000000003, O9, "UPI", "Pending", "01-01-2024", "₹1.00", None, "NA", None, None, None, None, None),
            (4000000000004, None, "COD", "Success", "01-01-2024", "₹1.00", "₹0.00", "NA", None, None, None, None, None),
        ],
        RAW_PAYMENTS,
    )
    s = {
        "customers": silver.silver_customers(bronze.bronze_customers(customers)),
        "products": silver.silver_products(bronze.bronze_products(products)),
        "orders": silver.silver_orders(bronze.bronze_orders(orders)),
        "payments": silver.silver_payments(bronze.bronze_payments(payments)),
    }
    return s


def test_silver_counts(layers):
    assert {k: v.count() for k, v in layers.items()} == {"customers": 2, "products": 3, "orders": 4, "payments": 3}
    assert layers["customers"].filter(F.col("Customer_ID") == C1).first()["City"] == "Pune"


def test_gold_revenue(layers):
    g1 = gold.gold_revenue_by_category_city(layers["orders"], layers["products"], layers["customers"])
    rows = {(r["Category"], r["City"]): (r["total_revenue"], r["total_orders"], r["avg_order_value"]) for r in g1.collect()}
    assert rows == {("Home", "Pune"): (600000.0, 3, 200000.0), ("Home", None): (600000.0, 1, 600000.0)}
    q1 = reports.top_categories(g1).collect()
    assert [(r["Category"], r["total_revenue"], r["total_orders"], r["avg_order_value"]) for r in q1] == [
        ("Home", 1200000.0, 4, 400000.0)
    ]
    assert reports.discount_by_category(g1).first()["discount_rate_pct"] == 1.0


def test_gold_customers(layers):
    g2 = gold.gold_customer_performance(layers["orders"], layers["customers"])
    rows = {r["Customer_ID"]: r for r in g2.collect()}
    assert (rows[C1]["total_spend"], rows[C1]["customer_segment"], rows[C1]["total_returns"]) == (500000.0, "MID VALUE", 1)
    assert (rows[C2]["total_spend"], rows[C2]["customer_segment"], rows[C2]["total_cancellations"]) == (100000.0, "LOW VALUE", 1)
    assert (rows[C3]["total_spend"], rows[C3]["customer_segment"], rows[C3]["City"]) == (600000.0, "HIGH VALUE", None)
    q7 = {r["State"]: (r["total_customers"], r["total_revenue"], r["avg_customer_spend"]) for r in reports.revenue_by_state(g2).collect()}
    assert q7 == {"MH": (2, 600000.0, 300000.0), None: (1, 600000.0, 600000.0)}


def test_gold_payments(layers):
    g3 = gold.gold_payment_analytics(layers["payments"]).collect()
    assert len(g3) == 1
    r = g3[0]
    assert (r["Payment_Mode"], r["total_transactions"], r["successful_payments"], r["failed_payments"]) == ("UPI", 3, 1, 1)
    assert (r["total_refunds"], r["failure_rate_pct"]) == (100000.0, 33.33)


def test_gold_stock(layers):
    g4 = gold.gold_stock_risk(layers["products"], layers["orders"])
    rows = {r["Product_ID"]: (r["total_units_sold"], r["days_of_stock_remaining"], r["stock_status"]) for r in g4.collect()}
    assert rows == {P1: (4, 913.0, "CRITICAL"), P2: (2, 2738.0, "LOW"), P3: (None, None, "CRITICAL")}
    assert [r["Product_ID"] for r in reports.critical_stock(g4).collect()] == [P3, P1]


def _eval(spark, col, values, dtype):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(col).collect()]


def test_trim_and_label(spark):
    assert _eval(spark, trim_text("x"), [" a ", "\ta\t", " a", " "], "string") == ["a", "\ta\t", " a", ""]
    labels = _eval(spark, label_by_keyword("x"), ["Desktop/Mobile", "mobile", "Tablet", None, "Desktop"], "string")
    assert labels == ["Mobile App", "Unknown", "Unknown", "Unknown", "Desktop Site"]


def test_currency(spark):
    got = _eval(spark, parse_currency("x"), [" ₹ 1,234.50 ", "₹1,00,000.00", "-₹5", " ₹ - ", "(5.00)", "NA", "", None], "string")
    assert got == [1234.5, 100000.0, -5.0, None, None, None, None, None]
    with pytest.raises(Exception):
        _eval(spark, parse_currency("x", strict=True), ["NA"], "string")


def test_serial_dates(spark):
    got = _eval(spark, serial_to_date("x"), [45292.0, 45292.9, 61.0, 60.0, 1.0, None], "double")
    assert got == [dt.date(2024, 1, 1), dt.date(2024, 1, 1), dt.date(1900, 3, 1), dt.date(1900, 2, 28), dt.date(1899, 12, 31), None]


def test_text_dates(spark):
    got = _eval(spark, parse_date("x"), ["05-03-2024", "5-3-2024", "31-02-2024", "2024-03-05", None], "string")
    assert got == [dt.date(2024, 3, 5), None, None, None, None]
    assert _eval(spark, parse_optional_date("x", strict=True), ["NA"], "string") == [None]
    assert _eval(spark, parse_optional_date("x"), [" NA"], "string") == [None]
    with pytest.raises(Exception):
        _eval(spark, parse_optional_date("x", strict=True), [" NA"], "string")


def test_rounding_and_labels(spark):
    assert _eval(spark, round_half_up("x", 2), [1.005], "double") == [1.01]
    assert _eval(spark, round_half_up("x", 0), [2.5], "double") == [3.0]
    seg = _eval(spark, spend_segment("x"), [100000.0, 100000.01, 500000.0, 500000.01], "double")
    assert seg == ["LOW VALUE", "MID VALUE", "MID VALUE", "HIGH VALUE"]
    df = spark.createDataFrame([(10,), (15,), (16,), (None,)], "s int")
    flags = [(r[0], r[1]) for r in df.select(stock_risk_flag("s", F.lit(10)), stock_status("s", F.lit(10))).collect()]
    assert flags == [("AT RISK", "CRITICAL"), ("HEALTHY", "LOW"), ("HEALTHY", "HEALTHY"), ("HEALTHY", "HEALTHY")]
