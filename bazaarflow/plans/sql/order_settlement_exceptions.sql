WITH settled AS (
    SELECT o.Order_ID, o.Order_Status, o.Total_Amount,
           count(*) FILTER (WHERE p.Payment_Status = 'Success') AS successful_payments,
           count(*) FILTER (WHERE p.Refund_Amount > 0) AS refunds,
           coalesce(sum(p.Refund_Amount) FILTER (WHERE p.Refund_Amount > 0), 0) AS refunded_amount
    FROM silver_orders o LEFT JOIN silver_payments p ON o.Order_ID = p.Order_ID
    GROUP BY ALL
), issues AS (
    SELECT *, 'unpaid' AS issue FROM settled WHERE Order_Status = 'Delivered' AND successful_payments = 0
    UNION ALL
    SELECT *, 'paid_twice' FROM settled WHERE successful_payments > 1
    UNION ALL
    SELECT *, 'refund_missing' FROM settled
    WHERE Order_Status IN ('Returned', 'Cancelled') AND successful_payments > 0 AND refunds = 0
    UNION ALL
    SELECT *, 'refund_not_due' FROM settled
    WHERE (Order_Status IS NULL OR Order_Status NOT IN ('Returned', 'Cancelled')) AND refunds > 0
)
SELECT Order_ID, issue, Order_Status, Total_Amount, successful_payments, refunded_amount FROM issues
