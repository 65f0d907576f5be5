SELECT * FROM (
    SELECT p.Payment_ID, p.Order_ID, o.Order_Date, p.Payment_Date, p.Refund_Date,
           CASE WHEN p.Payment_Date < o.Order_Date THEN 'payment_before_order'
                WHEN p.Refund_Date < p.Payment_Date THEN 'refund_before_payment' END AS issue
    FROM silver_payments p LEFT JOIN silver_orders o ON p.Order_ID = o.Order_ID
) t
WHERE issue IS NOT NULL
