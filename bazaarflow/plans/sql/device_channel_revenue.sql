SELECT c.Preferred_Device, count(DISTINCT o.Customer_ID) AS customers, count(*) AS order_count,
       CAST(sum(CAST(o.Total_Amount AS DECIMAL(38,6))) AS DOUBLE) AS total_revenue
FROM silver_orders o LEFT JOIN silver_customers c ON o.Customer_ID = c.Customer_ID
GROUP BY c.Preferred_Device
