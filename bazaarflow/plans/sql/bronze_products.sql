SELECT Product_ID, Product_Name, Category, Brand, Selling_Price, Discount_percent AS Discount_Pct,
       Profit_Margin_frac AS Profit_Margin, Stock_Quantity_nos AS Stock_Quantity, Reorder_Level, Launch_Date,
       Product_Status, CAST(current_timestamp AS TIMESTAMP) AS _ingested_at, 'bronze' AS _pipeline_layer
FROM raw_products
