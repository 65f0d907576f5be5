SELECT State, count(DISTINCT Customer_ID) AS total_customers,
       CAST(round(sum(CAST(total_spend AS DECIMAL(38,2))), 2) AS DOUBLE) AS total_revenue,
       ((2 * CAST(sum(CAST(total_spend AS DECIMAL(38,2))) * 100 AS HUGEINT) + count(total_spend))
          // (2 * count(total_spend))) / 100.0 AS avg_customer_spend
FROM gold_customer_performance
GROUP BY State
ORDER BY total_revenue DESC NULLS LAST, State NULLS LAST
