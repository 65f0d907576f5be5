SELECT b.Order_Status AS from_status, a.Order_Status AS to_status, count(*) AS order_count,
       CAST(sum(CAST(a.Total_Amount AS DECIMAL(38,6)) - CAST(coalesce(b.Total_Amount, 0) AS DECIMAL(38,6))) AS DOUBLE)
         AS revenue_change
FROM merged_orders a LEFT JOIN silver_orders b ON a.Order_ID = b.Order_ID
GROUP BY 1, 2
