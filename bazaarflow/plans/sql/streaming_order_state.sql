SELECT Order_ID, file_name, line_no, batch_date, received_at, Customer_ID, Product_ID, Order_Date, Quantity, Unit_Price,
       Discount_Amount, Tax_Amount, Shipping_Charge, Total_Amount, Order_Status, Payment_Mode
FROM (
    SELECT *, row_number() OVER (PARTITION BY Order_ID ORDER BY batch_date DESC, file_name DESC, line_no DESC) AS rn
    FROM update_lines_passing
) r
WHERE rn = 1
