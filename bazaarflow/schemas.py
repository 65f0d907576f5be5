"""Declared schemas of the raw exports.

Column names are the raw headers as the exports deliver them (units and blank columns
included); bronze repairs the headers.  Declaring the schema avoids a type-inference
pass over the data and pins integer ids to 64 bits.
"""

from pyspark.sql import types as T

RAW_CUSTOMERS = T.StructType(
    [
        T.StructField("Customer_ID", T.LongType()),
        T.StructField("Name", T.StringType()),
        T.StructField("Age", T.IntegerType()),
        T.StructField("Gender", T.StringType()),
        T.StructField("City", T.StringType()),
        T.StructField("State", T.StringType()),
        T.StructField("Membership_label", T.StringType()),
        T.StructField("Loyalty_Points", T.IntegerType()),
        T.StructField("Preferred_Device", T.StringType()),
    ]
)

RAW_PRODUCTS = T.StructType(
    [
        T.StructField("Product_ID", T.LongType()),
        T.StructField("Product_Name", T.StringType()),
        T.StructField("Category", T.StringType()),
        T.StructField("Brand", T.StringType()),
        T.StructField("Selling_Price", T.DoubleType()),
        T.StructField("Discount_percent", T.IntegerType()),
        T.StructField("Profit_Margin_frac", T.DoubleType()),
        T.StructField("Stock_Quantity_nos", T.IntegerType()),
        T.StructField("Reorder_Level", T.IntegerType()),
        T.StructField("Launch_Date", T.DoubleType()),
        T.StructField("Product_Status", T.StringType()),
    ]
)

RAW_ORDERS = T.StructType(
    [
        T.StructField("Order_ID", T.LongType()),
        T.StructField("Customer_ID", T.LongType()),
        T.StructField("Product_ID", T.LongType()),
        T.StructField("Order_Date", T.DoubleType()),
        T.StructField("Quantity_nos", T.IntegerType()),
        T.StructField("Unit_Price", T.DoubleType()),
        T.StructField("Discount_Amount", T.DoubleType()),
        T.StructField("Tax_Amount", T.DoubleType()),
        T.StructField("Shipping_Charge", T.IntegerType()),
        T.StructField("Total_Amount", T.DoubleType()),
        T.StructField("Order_Status", T.StringType()),
        T.StructField("Payment_Mode", T.StringType()),
    ]
)

RAW_PAYMENTS = T.StructType(
    [
        T.StructField("Payment_ID", T.LongType()),
        T.StructField("Order_ID", T.LongType()),
        T.StructField("Payment_Mode", T.StringType()),
        T.StructField("Payment_Status", T.StringType()),
        T.StructField("Payment_Date", T.StringType()),
        T.StructField("Transaction_Fee_Rs", T.StringType()),
        T.StructField("Refund_Amount_Rs", T.StringType()),
        T.StructField("Refund_Date", T.StringType()),
        T.StructField("Remarks", T.StringType()),
        T.StructField("blank_c9", T.StringType()),
        T.StructField("blank_c10", T.StringType()),
        T.StructField("blank_c11", T.StringType()),
        T.StructField("blank_c12", T.StringType()),
    ]
)

# Later daily order files: the order columns, then where and when each line arrived.
RAW_ORDER_UPDATES = T.StructType(
    RAW_ORDERS.fields
    + [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("batch_date", T.DateType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

# Export name -> declared schema; the exports are stored as <name>.<format> in one folder.
RAW_EXPORTS = {
    "raw_customers": RAW_CUSTOMERS,
    "raw_products": RAW_PRODUCTS,
    "raw_orders": RAW_ORDERS,
    "raw_payments": RAW_PAYMENTS,
    "raw_order_updates": RAW_ORDER_UPDATES,
}
