WITH oc AS (
    SELECT o.Order_ID, o.Total_Amount, p.Category
    FROM silver_orders o LEFT JOIN silver_products p ON o.Product_ID = p.Product_ID
), revenue AS (
    SELECT Category, count(*) AS order_count, CAST(sum(CAST(Total_Amount AS DECIMAL(38,6))) AS DOUBLE) AS total_revenue
    FROM oc GROUP BY Category
), refunds AS (
    SELECT oc.Category, count(*) AS refunds, CAST(sum(CAST(y.Refund_Amount AS DECIMAL(38,6))) AS DOUBLE) AS refunded_amount
    FROM silver_payments y JOIN oc ON y.Order_ID = oc.Order_ID
    WHERE y.Refund_Amount > 0
    GROUP BY oc.Category
)
SELECT r.Category, r.order_count, r.total_revenue, coalesce(f.refunds, 0) AS refunds,
       coalesce(f.refunded_amount, 0.0) AS refunded_amount,
       CASE WHEN r.total_revenue <> 0 THEN coalesce(f.refunded_amount, 0.0) * 100 / r.total_revenue END AS refund_rate_pct
FROM revenue r LEFT JOIN refunds f ON r.Category IS NOT DISTINCT FROM f.Category
