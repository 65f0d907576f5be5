WITH lines AS (
    SELECT NULL AS batch_date, NULL AS file_name, NULL AS line_no, Order_ID,
       Customer_ID, Product_ID, Order_Date, Quantity, Unit_Price, Discount_Amount, Tax_Amount, Shipping_Charge,
       Total_Amount, Order_Status, Payment_Mode
    FROM silver_orders
    UNION ALL
    SELECT batch_date, file_name, line_no, Order_ID,
       Customer_ID, Product_ID, Order_Date, Quantity, Unit_Price, Discount_Amount, Tax_Amount, Shipping_Charge,
       Total_Amount, Order_Status, Payment_Mode
    FROM update_lines_passing
), compared AS (
    SELECT *, row(Customer_ID, Product_ID, Order_Date, Quantity, Unit_Price, Discount_Amount, Tax_Amount, Shipping_Charge,
       Total_Amount, Order_Status, Payment_Mode) AS own,
           lag(row(Customer_ID, Product_ID, Order_Date, Quantity, Unit_Price, Discount_Amount, Tax_Amount, Shipping_Charge,
       Total_Amount, Order_Status, Payment_Mode)) OVER (
               PARTITION BY Order_ID ORDER BY batch_date NULLS FIRST, file_name NULLS FIRST, line_no NULLS FIRST) AS preceding_line
    FROM lines
)
SELECT Order_ID, row_number() OVER one_order AS version_no, batch_date AS valid_from,
       lead(batch_date) OVER one_order AS valid_to, lead(1) OVER one_order IS NULL AS is_current,
       Customer_ID, Product_ID, Order_Date, Quantity, Unit_Price, Discount_Amount, Tax_Amount, Shipping_Charge,
       Total_Amount, Order_Status, Payment_Mode
FROM compared
WHERE own IS DISTINCT FROM preceding_line
WINDOW one_order AS (PARTITION BY Order_ID ORDER BY batch_date NULLS FIRST, file_name NULLS FIRST, line_no NULLS FIRST)
