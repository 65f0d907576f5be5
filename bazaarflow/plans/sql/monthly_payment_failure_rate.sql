SELECT CAST(date_trunc('month', Payment_Date) AS DATE) AS payment_month, Payment_Mode, count(*) AS transactions,
       count(*) FILTER (WHERE Payment_Status = 'Failed') AS failed,
       (count(*) FILTER (WHERE Payment_Status = 'Failed')) * 100.0 / count(*) AS failure_rate_pct
FROM silver_payments
GROUP BY 1, 2
