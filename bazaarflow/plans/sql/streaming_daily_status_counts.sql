SELECT batch_date, trim(Order_Status, ' ') AS Order_Status, count(*) AS line_count,
       count(DISTINCT Order_ID) AS order_count,
       CAST(sum(CAST(Total_Amount AS DECIMAL(38,6))) AS DOUBLE) AS total_amount
FROM raw_order_updates
GROUP BY 1, 2
