SELECT Order_Status, count(*) AS order_count,
       CAST(sum(CAST(Total_Amount AS DECIMAL(38,6))) AS DOUBLE) AS total_revenue,
       count(*) * 100.0 / (SELECT count(*) FROM silver_orders) AS order_share_pct
FROM silver_orders
GROUP BY Order_Status
