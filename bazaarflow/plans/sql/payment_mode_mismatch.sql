SELECT p.Payment_ID, p.Order_ID, p.Payment_Mode AS payment_mode, o.Payment_Mode AS order_mode
FROM silver_payments p JOIN silver_orders o ON p.Order_ID = o.Order_ID
WHERE p.Payment_Mode <> o.Payment_Mode
