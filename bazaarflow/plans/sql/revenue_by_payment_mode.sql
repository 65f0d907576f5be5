SELECT Payment_Mode, count(*) AS order_count,
       CAST(sum(CAST(Total_Amount AS DECIMAL(38,6))) AS DOUBLE) AS total_revenue,
       CAST(sum(CAST(Total_Amount AS DECIMAL(38,6))) AS DOUBLE) * 100
         / (SELECT CAST(sum(CAST(Total_Amount AS DECIMAL(38,6))) AS DOUBLE) FROM silver_orders) AS revenue_share_pct
FROM silver_orders
GROUP BY Payment_Mode
