SELECT p.Category, c.City,
       CAST(round(sum(CAST(o.Total_Amount AS DECIMAL(38,6))), 2) AS DOUBLE) AS total_revenue,
       count(o.Order_ID) AS total_orders,
       ((2 * CAST(sum(CAST(o.Total_Amount AS DECIMAL(38,6))) * 1000000 AS HUGEINT) + count(o.Total_Amount) * 10000)
          // (2 * count(o.Total_Amount) * 10000)) / 100.0 AS avg_order_value,
       CAST(round(sum(CAST(o.Discount_Amount AS DECIMAL(38,6))), 2) AS DOUBLE) AS total_discount_given,
       CAST(round(sum(CAST(o.Tax_Amount AS DECIMAL(38,6))), 2) AS DOUBLE) AS total_tax_collected,
       CAST(current_timestamp AS TIMESTAMP) AS _gold_processed_at, 'gold' AS _pipeline_layer
FROM silver_orders o
LEFT JOIN silver_products p ON o.Product_ID = p.Product_ID
LEFT JOIN silver_customers c ON o.Customer_ID = c.Customer_ID
GROUP BY p.Category, c.City
