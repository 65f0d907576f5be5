SELECT o.Customer_ID, c.Name, c.City, c.State, c.Membership_label, c.Loyalty_Points,
       o.total_spend, o.total_orders, o.avg_order_value, o.total_returns, o.total_cancellations,
       CASE WHEN o.total_spend > 500000 THEN 'HIGH VALUE' WHEN o.total_spend > 100000 THEN 'MID VALUE'
            ELSE 'LOW VALUE' END AS customer_segment,
       CAST(current_timestamp AS TIMESTAMP) AS _gold_processed_at, 'gold' AS _pipeline_layer
FROM (
    SELECT Customer_ID,
           CAST(round(sum(CAST(Total_Amount AS DECIMAL(38,6))), 2) AS DOUBLE) AS total_spend,
           count(Order_ID) AS total_orders,
           ((2 * CAST(sum(CAST(Total_Amount AS DECIMAL(38,6))) * 1000000 AS HUGEINT) + count(Total_Amount) * 10000)
              // (2 * count(Total_Amount) * 10000)) / 100.0 AS avg_order_value,
           CAST(count(*) FILTER (WHERE Order_Status = 'Returned') AS BIGINT) AS total_returns,
           CAST(count(*) FILTER (WHERE Order_Status = 'Cancelled') AS BIGINT) AS total_cancellations
    FROM silver_orders
    GROUP BY Customer_ID
) o
LEFT JOIN silver_customers c ON o.Customer_ID = c.Customer_ID
