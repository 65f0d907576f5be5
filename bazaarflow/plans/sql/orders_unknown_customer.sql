SELECT Customer_ID, count(*) AS order_count, CAST(sum(CAST(Total_Amount AS DECIMAL(38,6))) AS DOUBLE) AS total_revenue
FROM silver_orders o
WHERE NOT EXISTS (SELECT 1 FROM silver_customers c WHERE c.Customer_ID = o.Customer_ID)
GROUP BY Customer_ID
