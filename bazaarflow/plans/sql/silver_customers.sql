SELECT *, CAST(current_timestamp AS TIMESTAMP) AS _silver_processed_at, 'silver' AS _pipeline_layer
FROM cleaned_customers
WHERE Customer_ID IS NOT NULL AND City IS NOT NULL
