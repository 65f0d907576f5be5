SELECT table_name, record_key, list_sort(list_filter(rules, lambda x: x IS NOT NULL)) AS failed_rules
FROM (
    SELECT 'customers' AS table_name, CAST(Customer_ID AS VARCHAR) AS record_key,
           [CASE WHEN Customer_ID IS NULL THEN 'valid_customer_id' END,
            CASE WHEN City IS NULL THEN 'valid_city' END] AS rules
    FROM cleaned_customers
    UNION ALL
    SELECT 'products', CAST(Product_ID AS VARCHAR),
           [CASE WHEN Product_ID IS NULL THEN 'valid_product_id' END,
            CASE WHEN NOT coalesce(Selling_Price > 0, false) THEN 'valid_selling_price' END]
    FROM cleaned_products
    UNION ALL
    SELECT 'orders', CAST(Order_ID AS VARCHAR),
           [CASE WHEN Order_ID IS NULL THEN 'valid_order_id' END,
            CASE WHEN Customer_ID IS NULL THEN 'valid_customer_id' END,
            CASE WHEN NOT coalesce(Total_Amount > 0, false) THEN 'valid_total_amount' END]
    FROM cleaned_orders
    UNION ALL
    SELECT 'payments', CAST(Payment_ID AS VARCHAR),
           [CASE WHEN Payment_ID IS NULL THEN 'valid_payment_id' END,
            CASE WHEN Order_ID IS NULL THEN 'valid_order_id' END]
    FROM cleaned_payments
) t
WHERE len(list_filter(rules, lambda x: x IS NOT NULL)) > 0
