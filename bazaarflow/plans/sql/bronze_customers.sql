SELECT *, CAST(current_timestamp AS TIMESTAMP) AS _ingested_at, 'bronze' AS _pipeline_layer
FROM raw_customers
