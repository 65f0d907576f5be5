WITH days AS (
    SELECT DISTINCT Customer_ID, Order_Date FROM silver_orders WHERE Order_Date IS NOT NULL
), waits AS (
    SELECT Customer_ID, lead(Order_Date) OVER (PARTITION BY Customer_ID ORDER BY Order_Date) AS next_day, Order_Date FROM days
), labelled AS (
    SELECT c.Membership_label, next_day IS NOT NULL AS ended,
           coalesce(next_day, (SELECT max(Order_Date) FROM days)) - w.Order_Date AS days_waited
    FROM waits w LEFT JOIN silver_customers c ON w.Customer_ID = c.Customer_ID
), steps AS (
    SELECT e.Membership_label, e.days_waited, e.reordered,
           (SELECT count(*) FROM labelled l
            WHERE l.Membership_label IS NOT DISTINCT FROM e.Membership_label AND l.days_waited >= e.days_waited) AS at_risk
    FROM (SELECT Membership_label, days_waited, count(*) AS reordered FROM labelled WHERE ended GROUP BY ALL) e
)
SELECT Membership_label, days_waited, at_risk, reordered,
       product(1 - reordered / at_risk) OVER (PARTITION BY Membership_label ORDER BY days_waited) AS share_waiting
FROM steps
