SELECT file_name, line_no, batch_date, received_at, Order_ID, Customer_ID, Product_ID,
       DATE '1899-12-30' + TRY_CAST(trunc(Order_Date) AS INTEGER) AS Order_Date, Quantity_nos AS Quantity,
       CAST(Unit_Price AS DOUBLE) AS Unit_Price, CAST(Discount_Amount AS DOUBLE) AS Discount_Amount,
       CAST(Tax_Amount AS DOUBLE) AS Tax_Amount, CAST(Shipping_Charge AS DOUBLE) AS Shipping_Charge,
       CAST(Total_Amount AS DOUBLE) AS Total_Amount, trim(Order_Status, ' ') AS Order_Status,
       trim(Payment_Mode, ' ') AS Payment_Mode
FROM raw_order_updates
WHERE Order_ID IS NOT NULL AND Customer_ID IS NOT NULL AND Total_Amount > 0
