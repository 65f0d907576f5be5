SELECT Order_ID, Customer_ID, Product_ID, Order_Date, Quantity_nos AS Quantity, Unit_Price, Discount_Amount, Tax_Amount,
       Shipping_Charge, Total_Amount, Order_Status, Payment_Mode,
       CAST(current_timestamp AS TIMESTAMP) AS _ingested_at, 'bronze' AS _pipeline_layer
FROM raw_orders
