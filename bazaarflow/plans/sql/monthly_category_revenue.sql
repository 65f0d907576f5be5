SELECT CAST(date_trunc('month', o.Order_Date) AS DATE) AS order_month, p.Category, count(*) AS order_count,
       CAST(sum(o.Quantity) AS BIGINT) AS units,
       CAST(sum(CAST(o.Total_Amount AS DECIMAL(38,6))) AS DOUBLE) AS total_revenue
FROM silver_orders o LEFT JOIN silver_products p ON o.Product_ID = p.Product_ID
GROUP BY 1, 2
