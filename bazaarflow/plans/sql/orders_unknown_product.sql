SELECT Product_ID, count(*) AS order_count, CAST(sum(Quantity) AS BIGINT) AS units,
       CAST(sum(CAST(Total_Amount AS DECIMAL(38,6))) AS DOUBLE) AS total_revenue
FROM silver_orders o
WHERE o.Product_ID IS NULL OR NOT EXISTS (SELECT 1 FROM silver_products p WHERE p.Product_ID = o.Product_ID)
GROUP BY Product_ID
