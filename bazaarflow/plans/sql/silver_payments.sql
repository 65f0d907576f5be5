SELECT *, CAST(current_timestamp AS TIMESTAMP) AS _silver_processed_at, 'silver' AS _pipeline_layer
FROM cleaned_payments
WHERE Payment_ID IS NOT NULL AND Order_ID IS NOT NULL
