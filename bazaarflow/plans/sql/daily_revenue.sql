SELECT Order_Date AS order_date, count(*) AS order_count,
       CAST(sum(CAST(Total_Amount AS DECIMAL(38,6))) AS DOUBLE) AS total_revenue,
       count(DISTINCT Customer_ID) AS distinct_customers
FROM silver_orders
GROUP BY Order_Date
