WITH active AS (
    SELECT DISTINCT Customer_ID, CAST(date_trunc('month', Order_Date) AS DATE) AS month FROM silver_orders WHERE Order_Date IS NOT NULL
), cohorts AS (
    SELECT Customer_ID, min(month) AS cohort_month FROM active GROUP BY Customer_ID
), sizes AS (
    SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month
)
SELECT c.cohort_month,
       CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS months_since,
       s.cohort_size, count(*) AS active_customers, count(*) / CAST(s.cohort_size AS DOUBLE) AS retention
FROM active a JOIN cohorts c ON a.Customer_ID = c.Customer_ID JOIN sizes s ON s.cohort_month = c.cohort_month
GROUP BY c.cohort_month, months_since, s.cohort_size
