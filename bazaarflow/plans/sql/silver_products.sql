SELECT *, CAST(current_timestamp AS TIMESTAMP) AS _silver_processed_at, 'silver' AS _pipeline_layer
FROM cleaned_products
WHERE Product_ID IS NOT NULL AND Selling_Price > 0
