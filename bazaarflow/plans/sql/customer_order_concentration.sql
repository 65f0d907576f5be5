SELECT Customer_ID, order_count, total_revenue,
       order_count * 100.0 / (SELECT count(*) FROM silver_orders) AS order_share_pct, rank_by_orders
FROM (
    SELECT Customer_ID, count(*) AS order_count,
           CAST(sum(CAST(Total_Amount AS DECIMAL(38,6))) AS DOUBLE) AS total_revenue,
           CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS rank_by_orders
    FROM silver_orders GROUP BY Customer_ID
) r
WHERE rank_by_orders <= 20
