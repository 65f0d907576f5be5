SELECT table_name, row_count FROM (
    SELECT 1 AS pos, 'gold_revenue_by_category_city' AS table_name,
           (SELECT count(*) FROM (
                SELECT DISTINCT p.Category, c.City
                FROM merged_orders o
                LEFT JOIN silver_products p ON o.Product_ID = p.Product_ID
                LEFT JOIN silver_customers c ON o.Customer_ID = c.Customer_ID)) AS row_count
    UNION ALL SELECT 2, 'gold_customer_performance', (SELECT count(DISTINCT Customer_ID) FROM merged_orders)
    UNION ALL SELECT 3, 'gold_payment_analytics', (SELECT count(*) FROM gold_payment_analytics)
    UNION ALL SELECT 4, 'gold_stock_risk', (SELECT count(*) FROM silver_products)
) t
ORDER BY pos
