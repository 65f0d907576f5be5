SELECT p.Payment_ID, p.Order_ID, p.Refund_Amount, o.Total_Amount, p.Refund_Amount - o.Total_Amount AS excess
FROM silver_payments p JOIN silver_orders o ON p.Order_ID = o.Order_ID
WHERE p.Refund_Amount > o.Total_Amount
