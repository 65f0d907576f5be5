SELECT Category,
       CAST(sum(CAST(total_revenue AS DECIMAL(38,2))) AS DOUBLE) AS total_revenue,
       CAST(sum(total_orders) AS BIGINT) AS total_orders,
       ((2 * CAST(sum(CAST(avg_order_value AS DECIMAL(38,2))) * 100 AS HUGEINT) + count(avg_order_value))
          // (2 * count(avg_order_value))) / 100.0 AS avg_order_value
FROM gold_revenue_by_category_city
GROUP BY Category
ORDER BY total_revenue DESC NULLS LAST, Category NULLS LAST
LIMIT 10
