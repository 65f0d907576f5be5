SELECT Payment_Mode, count(*) AS refunds,
       CAST(sum(CAST(Refund_Amount AS DECIMAL(38,6))) AS DOUBLE) AS refunded_amount,
       count(Refund_Date - Payment_Date) AS dated_refunds,
       avg(Refund_Date - Payment_Date) AS avg_days,
       CAST(max(Refund_Date - Payment_Date) AS INTEGER) AS max_days
FROM silver_payments
WHERE Refund_Amount > 0
GROUP BY Payment_Mode
