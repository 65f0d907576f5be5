SELECT CAST(CASE grouping(c.State, p.Category) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       c.State, p.Category, count(*) AS order_count,
       CAST(sum(CAST(o.Total_Amount AS DECIMAL(38,6))) AS DOUBLE) AS total_revenue
FROM silver_orders o
LEFT JOIN silver_customers c ON o.Customer_ID = c.Customer_ID
LEFT JOIN silver_products p ON o.Product_ID = p.Product_ID
GROUP BY ROLLUP (c.State, p.Category)
