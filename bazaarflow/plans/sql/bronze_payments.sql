SELECT Payment_ID, Order_ID, Payment_Mode, Payment_Status, Payment_Date, Transaction_Fee_Rs AS Transaction_Fee,
       Refund_Amount_Rs AS Refund_Amount, Refund_Date, Remarks,
       CAST(current_timestamp AS TIMESTAMP) AS _ingested_at, 'bronze' AS _pipeline_layer
FROM raw_payments
