SELECT p.Payment_ID, p.Order_ID, p.Payment_Mode, p.Payment_Status, p.Payment_Date, p.Transaction_Fee, p.Refund_Amount,
       p.Refund_Date, o.Customer_ID, o.Product_ID, o.Order_Date, o.Total_Amount, o.Order_Status
FROM silver_payments p LEFT JOIN silver_orders o ON p.Order_ID = o.Order_ID
