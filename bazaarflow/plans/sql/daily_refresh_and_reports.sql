SELECT table_name AS output_name, row_count FROM (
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
    UNION ALL SELECT 13, 'top_categories', (SELECT least(count(DISTINCT Category) + max(CASE WHEN Category IS NULL THEN 1 ELSE 0 END), 10) FROM gold_revenue_by_category_city)
    UNION ALL SELECT 14, 'top_cities', (SELECT least(count(DISTINCT City) + max(CASE WHEN City IS NULL THEN 1 ELSE 0 END), 10) FROM gold_revenue_by_category_city)
    UNION ALL SELECT 15, 'top_customers', (SELECT least(count(*), 10) FROM gold_customer_performance WHERE customer_segment = 'HIGH VALUE')
    UNION ALL SELECT 16, 'payment_failure_rates', (SELECT count(*) FROM gold_payment_analytics)
    UNION ALL SELECT 17, 'critical_stock', (SELECT count(*) FROM gold_stock_risk WHERE stock_status = 'CRITICAL')
    UNION ALL SELECT 18, 'discount_by_category', (SELECT count(DISTINCT Category) + max(CASE WHEN Category IS NULL THEN 1 ELSE 0 END) FROM gold_revenue_by_category_city)
    UNION ALL SELECT 19, 'revenue_by_state', (SELECT count(DISTINCT State) + max(CASE WHEN State IS NULL THEN 1 ELSE 0 END) FROM gold_customer_performance)
) t
ORDER BY pos
