SELECT Product_ID, Product_Name, trim(Category, ' ') AS Category, trim(Brand, ' ') AS Brand, Selling_Price,
       Discount_percent AS Discount_Pct, Profit_Margin_frac AS Profit_Margin, Stock_Quantity_nos AS Stock_Quantity,
       Reorder_Level, DATE '1899-12-30' + TRY_CAST(trunc(Launch_Date) AS INTEGER) AS Launch_Date,
       trim(Product_Status, ' ') AS Product_Status,
       CASE WHEN Stock_Quantity_nos <= Reorder_Level THEN 'AT RISK' ELSE 'HEALTHY' END AS stock_risk_flag
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY Product_ID
        ORDER BY Product_Name NULLS FIRST, Category NULLS FIRST, Brand NULLS FIRST, Selling_Price NULLS FIRST,
                 Discount_percent NULLS FIRST, Profit_Margin_frac NULLS FIRST, Stock_Quantity_nos NULLS FIRST,
                 Reorder_Level NULLS FIRST, Launch_Date NULLS FIRST, Product_Status NULLS FIRST) AS rn
    FROM raw_products
) d
WHERE rn = 1
