WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', min(Order_Date)), date_trunc('month', max(Order_Date)), INTERVAL 1 MONTH))::DATE AS month
    FROM silver_orders
), spend AS (
    SELECT month, Customer_ID, round(sum(Total_Amount::DECIMAL(38, 6)), 2) AS spend
    FROM months JOIN silver_orders ON Order_Date >= month - INTERVAL 11 MONTH AND Order_Date < month + INTERVAL 1 MONTH
    GROUP BY ALL
), segments AS (
    SELECT *, CASE WHEN spend > 500000 THEN 'HIGH VALUE' WHEN spend > 100000 THEN 'MID VALUE' ELSE 'LOW VALUE' END AS segment FROM spend
), moves AS (
    SELECT coalesce(n.month, (b.month + INTERVAL 1 MONTH)::DATE) AS month, b.segment AS from_segment, n.segment AS to_segment,
           coalesce(n.spend, 0) - coalesce(b.spend, 0) AS change
    FROM segments n FULL JOIN segments b ON n.month = b.month + INTERVAL 1 MONTH AND n.Customer_ID = b.Customer_ID
)
SELECT month, from_segment, to_segment, count(*) AS customers, sum(change)::DOUBLE AS spend_change
FROM moves WHERE month <= (SELECT max(month) FROM months) GROUP BY ALL
