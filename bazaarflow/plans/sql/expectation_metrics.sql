SELECT 'customers' AS table_name, rule_name, action, passed_rows, n - passed_rows AS failed_rows
FROM (SELECT count(*) AS n,
             count(*) FILTER (WHERE Customer_ID IS NOT NULL) AS r1,
             count(*) FILTER (WHERE City IS NOT NULL) AS r2,
             count(*) FILTER (WHERE Age BETWEEN 18 AND 100) AS r3
      FROM cleaned_customers) c,
     LATERAL (VALUES ('valid_customer_id', 'drop', r1), ('valid_city', 'drop', r2), ('valid_age', 'warn', r3))
       v(rule_name, action, passed_rows)
UNION ALL
SELECT 'products', rule_name, action, passed_rows, n - passed_rows
FROM (SELECT count(*) AS n,
             count(*) FILTER (WHERE Product_ID IS NOT NULL) AS r1,
             count(*) FILTER (WHERE Selling_Price > 0) AS r2,
             count(*) FILTER (WHERE Stock_Quantity >= 0) AS r3
      FROM cleaned_products) c,
     LATERAL (VALUES ('valid_product_id', 'drop', r1), ('valid_selling_price', 'drop', r2), ('valid_stock', 'warn', r3))
       v(rule_name, action, passed_rows)
UNION ALL
SELECT 'orders', rule_name, action, passed_rows, n - passed_rows
FROM (SELECT count(*) AS n,
             count(*) FILTER (WHERE Order_ID IS NOT NULL) AS r1,
             count(*) FILTER (WHERE Customer_ID IS NOT NULL) AS r2,
             count(*) FILTER (WHERE Total_Amount > 0) AS r3,
             count(*) FILTER (WHERE Quantity > 0) AS r4
      FROM cleaned_orders) c,
     LATERAL (VALUES ('valid_order_id', 'drop', r1), ('valid_customer_id', 'drop', r2),
                     ('valid_total_amount', 'drop', r3), ('valid_quantity', 'warn', r4))
       v(rule_name, action, passed_rows)
UNION ALL
SELECT 'payments', rule_name, action, passed_rows, n - passed_rows
FROM (SELECT count(*) AS n,
             count(*) FILTER (WHERE Payment_ID IS NOT NULL) AS r1,
             count(*) FILTER (WHERE Order_ID IS NOT NULL) AS r2,
             count(*) FILTER (WHERE Payment_Status IN ('Success', 'Failed')) AS r3
      FROM cleaned_payments) c,
     LATERAL (VALUES ('valid_payment_id', 'drop', r1), ('valid_order_id', 'drop', r2), ('valid_payment_status', 'warn', r3))
       v(rule_name, action, passed_rows)
