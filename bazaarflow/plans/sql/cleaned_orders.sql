SELECT Order_ID, Customer_ID, Product_ID, DATE '1899-12-30' + TRY_CAST(trunc(Order_Date) AS INTEGER) AS Order_Date,
       Quantity_nos AS Quantity, CAST(Unit_Price AS DOUBLE) AS Unit_Price,
       CAST(Discount_Amount AS DOUBLE) AS Discount_Amount, CAST(Tax_Amount AS DOUBLE) AS Tax_Amount,
       CAST(Shipping_Charge AS DOUBLE) AS Shipping_Charge, CAST(Total_Amount AS DOUBLE) AS Total_Amount,
       trim(Order_Status, ' ') AS Order_Status, trim(Payment_Mode, ' ') AS Payment_Mode
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY Order_ID
        ORDER BY Customer_ID NULLS FIRST, Product_ID NULLS FIRST, Order_Date NULLS FIRST, Quantity_nos NULLS FIRST,
                 Unit_Price NULLS FIRST, Discount_Amount NULLS FIRST, Tax_Amount NULLS FIRST,
                 Shipping_Charge NULLS FIRST, Total_Amount NULLS FIRST, Order_Status NULLS FIRST,
                 Payment_Mode NULLS FIRST) AS rn
    FROM raw_orders
) d
WHERE rn = 1
