SELECT o.Order_ID, count(p.Payment_ID) AS attempts,
       count(p.Payment_ID) FILTER (WHERE p.Payment_Status = 'Success') AS successes,
       count(p.Payment_ID) FILTER (WHERE p.Payment_Status = 'Failed') AS failures,
       count(p.Payment_ID) FILTER (WHERE p.Payment_Status IS NULL OR p.Payment_Status NOT IN ('Success', 'Failed')) AS other_status,
       (count(p.Payment_ID) FILTER (WHERE p.Payment_Status = 'Success')) > 0
         AND (count(p.Payment_ID) FILTER (WHERE p.Payment_Status = 'Failed')) > 0 AS paid_after_failure,
       max(p.Payment_Date) AS last_payment_date
FROM silver_orders o LEFT JOIN silver_payments p ON o.Order_ID = p.Order_ID
GROUP BY o.Order_ID
