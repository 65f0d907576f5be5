SELECT Product_ID, Product_Name, Category, Brand, Stock_Quantity, Reorder_Level, days_of_stock_remaining, stock_status
FROM gold_stock_risk
WHERE stock_status = 'CRITICAL'
ORDER BY days_of_stock_remaining ASC NULLS FIRST, Product_ID NULLS LAST
