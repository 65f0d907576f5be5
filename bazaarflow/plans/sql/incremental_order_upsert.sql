SELECT *, CAST(current_timestamp AS TIMESTAMP) AS _silver_processed_at, 'silver' AS _pipeline_layer
FROM merged_orders
