SELECT Category, order_month, total_revenue, previous_revenue,
       CASE WHEN previous_revenue <> 0 THEN (total_revenue - previous_revenue) * 100 / previous_revenue END AS growth_pct
FROM (
    SELECT Category, order_month, total_revenue,
           lag(total_revenue) OVER (PARTITION BY Category ORDER BY order_month) AS previous_revenue
    FROM (
        SELECT p.Category, CAST(date_trunc('month', o.Order_Date) AS DATE) AS order_month,
               CAST(sum(CAST(o.Total_Amount AS DECIMAL(38,6))) AS DOUBLE) AS total_revenue
        FROM silver_orders o LEFT JOIN silver_products p ON o.Product_ID = p.Product_ID
        WHERE o.Order_Date IS NOT NULL
        GROUP BY 1, 2
    ) m
) g
