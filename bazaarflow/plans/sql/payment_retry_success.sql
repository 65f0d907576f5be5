SELECT Payment_Mode, count(*) AS failed_first, count(*) FILTER (WHERE attempts > 1) AS retried,
       count(*) FILTER (WHERE later_success) AS recovered,
       count(*) FILTER (WHERE later_success) / count(*) AS success_share
FROM (
    SELECT Payment_Mode, Payment_Status, count(*) OVER (PARTITION BY Order_ID) AS attempts,
           coalesce(bool_or(Payment_Status = 'Success') OVER (
               PARTITION BY Order_ID ORDER BY Payment_Date NULLS LAST, Payment_ID
               ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), false) AS later_success,
           row_number() OVER (PARTITION BY Order_ID ORDER BY Payment_Date NULLS LAST, Payment_ID) AS attempt
    FROM silver_payments
    WHERE Order_ID IS NOT NULL
) attempts
WHERE attempt = 1 AND Payment_Status = 'Failed'
GROUP BY Payment_Mode
