SELECT CAST(isodow(Order_Date) AS INTEGER) AS day_of_week, count(*) AS order_count,
       CAST(sum(CAST(Total_Amount AS DECIMAL(38,6))) AS DOUBLE) AS total_revenue,
       CAST(sum(CAST(Total_Amount AS DECIMAL(38,6))) AS DOUBLE) / count(*) AS avg_order_value
FROM silver_orders
GROUP BY 1
