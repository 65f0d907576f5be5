WITH lines AS (
    SELECT *, CAST(timezone('UTC', received_at) AS DATE) - batch_date AS delay,
           NOT (Order_ID IS NOT NULL AND Customer_ID IS NOT NULL AND coalesce(Total_Amount > 0, false)) AS fails
    FROM raw_order_updates
), versions AS (
    SELECT file_name, count(*) AS n FROM lines
    GROUP BY file_name, Order_ID, Customer_ID, Product_ID, Order_Date, Quantity_nos, Unit_Price, Discount_Amount,
             Tax_Amount, Shipping_Charge, Total_Amount, Order_Status, Payment_Mode
)
SELECT l.file_name, min(l.batch_date) AS batch_date, count(*) AS line_count,
       count(DISTINCT l.Order_ID) AS distinct_orders,
       count(*) - (SELECT count(*) FROM versions v WHERE v.file_name = l.file_name) AS repeated_lines,
       count(*) FILTER (WHERE l.fails) AS failing_lines,
       count(*) FILTER (WHERE l.delay > 0) AS late_lines,
       CAST(greatest(max(l.delay), 0) AS INTEGER) AS max_delay_days
FROM lines l
GROUP BY l.file_name
