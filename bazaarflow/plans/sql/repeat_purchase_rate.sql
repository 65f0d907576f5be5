SELECT c.Membership_label, count(*) AS buyers, count(*) FILTER (WHERE b.n >= 2) AS repeat_buyers,
       (count(*) FILTER (WHERE b.n >= 2)) / CAST(count(*) AS DOUBLE) AS repeat_rate
FROM (SELECT Customer_ID, count(*) AS n FROM silver_orders GROUP BY Customer_ID) b
LEFT JOIN silver_customers c ON b.Customer_ID = c.Customer_ID
GROUP BY c.Membership_label
