SELECT table_name, row_count FROM (
    SELECT 1 AS pos, 'bronze_customers' AS table_name, (SELECT count(*) FROM raw_customers) AS row_count
    UNION ALL SELECT 2, 'bronze_products', (SELECT count(*) FROM raw_products)
    UNION ALL SELECT 3, 'bronze_orders', (SELECT count(*) FROM raw_orders)
    UNION ALL SELECT 4, 'bronze_payments', (SELECT count(*) FROM raw_payments)
    UNION ALL SELECT 5, 'silver_customers', (SELECT count(*) FROM silver_customers)
    UNION ALL SELECT 6, 'silver_products', (SELECT count(*) FROM silver_products)
    UNION ALL SELECT 7, 'silver_orders', (SELECT count(*) FROM silver_orders)
    UNION ALL SELECT 8, 'silver_payments', (SELECT count(*) FROM silver_payments)
    UNION ALL SELECT 9, 'gold_revenue_by_category_city', (SELECT count(*) FROM gold_revenue_by_category_city)
    UNION ALL SELECT 10, 'gold_customer_performance', (SELECT count(*) FROM gold_customer_performance)
    UNION ALL SELECT 11, 'gold_payment_analytics', (SELECT count(*) FROM gold_payment_analytics)
    UNION ALL SELECT 12, 'gold_stock_risk', (SELECT count(*) FROM gold_stock_risk)
) t
ORDER BY pos
