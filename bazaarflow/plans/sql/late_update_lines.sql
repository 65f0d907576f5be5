SELECT file_name, line_no, Order_ID, batch_date, received_at,
       CAST(CAST(timezone('UTC', received_at) AS DATE) - batch_date AS INTEGER) AS delay_days
FROM raw_order_updates
WHERE CAST(timezone('UTC', received_at) AS DATE) > batch_date
