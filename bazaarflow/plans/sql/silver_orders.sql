SELECT *, CAST(current_timestamp AS TIMESTAMP) AS _silver_processed_at, 'silver' AS _pipeline_layer
FROM cleaned_orders
WHERE Order_ID IS NOT NULL AND Customer_ID IS NOT NULL AND Total_Amount > 0
