SELECT Discount_Pct, order_count, total_revenue, total_discount,
       CASE WHEN total_revenue <> 0 THEN total_discount * 100 / total_revenue END AS discount_rate_pct
FROM (
    SELECT p.Discount_Pct, count(*) AS order_count,
           CAST(sum(CAST(o.Total_Amount AS DECIMAL(38,6))) AS DOUBLE) AS total_revenue,
           CAST(sum(CAST(o.Discount_Amount AS DECIMAL(38,6))) AS DOUBLE) AS total_discount
    FROM silver_orders o LEFT JOIN silver_products p ON o.Product_ID = p.Product_ID
    GROUP BY p.Discount_Pct
) s
