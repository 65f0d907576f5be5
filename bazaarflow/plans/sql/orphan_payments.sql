SELECT Payment_ID, Order_ID, Payment_Status, Payment_Date
FROM silver_payments p
WHERE NOT EXISTS (SELECT 1 FROM silver_orders o WHERE o.Order_ID = p.Order_ID)
