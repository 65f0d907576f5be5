SELECT Product_ID, Product_Name, Category, Stock_Quantity, Reorder_Level
FROM silver_products p
WHERE NOT EXISTS (SELECT 1 FROM silver_orders o WHERE o.Product_ID = p.Product_ID)
