SELECT p.Product_ID, p.Product_Name, p.Category, p.Brand, p.Stock_Quantity, p.Reorder_Level, s.total_units_sold,
       CASE WHEN s.total_units_sold > 0
            THEN round(p.Stock_Quantity / (s.total_units_sold / 365.0), 0) END AS days_of_stock_remaining,
       CASE WHEN p.Stock_Quantity <= p.Reorder_Level THEN 'CRITICAL'
            WHEN p.Stock_Quantity <= p.Reorder_Level * 1.5 THEN 'LOW' ELSE 'HEALTHY' END AS stock_status,
       p.Profit_Margin,
       CAST(current_timestamp AS TIMESTAMP) AS _gold_processed_at, 'gold' AS _pipeline_layer
FROM silver_products p
LEFT JOIN (
    SELECT Product_ID, CAST(sum(Quantity) AS BIGINT) AS total_units_sold FROM silver_orders GROUP BY Product_ID
) s ON p.Product_ID = s.Product_ID
