SELECT Customer_ID, max(Order_Date) AS last_order_date,
       CAST((SELECT max(Order_Date) FROM silver_orders) - max(Order_Date) AS INTEGER) AS recency_days,
       count(*) AS frequency,
       CAST(sum(CAST(Total_Amount AS DECIMAL(38,6))) AS DOUBLE) AS monetary
FROM silver_orders
GROUP BY Customer_ID
