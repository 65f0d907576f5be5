SELECT order_month, CAST(r AS DOUBLE) AS monthly_revenue,
       CAST(sum(r) OVER (ORDER BY order_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS cumulative_revenue
FROM (
    SELECT CAST(date_trunc('month', Order_Date) AS DATE) AS order_month, sum(CAST(Total_Amount AS DECIMAL(38,6))) AS r
    FROM silver_orders WHERE Order_Date IS NOT NULL GROUP BY 1
) m
