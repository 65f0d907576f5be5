SELECT 'customers' AS table_name, Customer_ID AS record_key, sum(n) AS line_count, count(*) AS distinct_versions
FROM (SELECT Customer_ID, count(*) AS n FROM raw_customers WHERE Customer_ID IS NOT NULL
      GROUP BY Customer_ID, Name, Age, Gender, City, State, Membership_label, Loyalty_Points, Preferred_Device) v GROUP BY Customer_ID HAVING count(*) >= 2
UNION ALL
SELECT 'products', Product_ID, sum(n), count(*)
FROM (SELECT Product_ID, count(*) AS n FROM raw_products WHERE Product_ID IS NOT NULL
      GROUP BY Product_ID, Product_Name, Category, Brand, Selling_Price, Discount_percent, Profit_Margin_frac,
               Stock_Quantity_nos, Reorder_Level, Launch_Date, Product_Status) v GROUP BY Product_ID HAVING count(*) >= 2
UNION ALL
SELECT 'orders', Order_ID, sum(n), count(*)
FROM (SELECT Order_ID, count(*) AS n FROM raw_orders WHERE Order_ID IS NOT NULL
      GROUP BY Order_ID, Customer_ID, Product_ID, Order_Date, Quantity_nos, Unit_Price, Discount_Amount, Tax_Amount,
               Shipping_Charge, Total_Amount, Order_Status, Payment_Mode) v GROUP BY Order_ID HAVING count(*) >= 2
UNION ALL
SELECT 'payments', Payment_ID, sum(n), count(*)
FROM (SELECT Payment_ID, count(*) AS n FROM raw_payments WHERE Payment_ID IS NOT NULL
      GROUP BY Payment_ID, Order_ID, Payment_Mode, Payment_Status, Payment_Date, Transaction_Fee_Rs, Refund_Amount_Rs,
               Refund_Date, Remarks, blank_c9, blank_c10, blank_c11, blank_c12) v GROUP BY Payment_ID HAVING count(*) >= 2
