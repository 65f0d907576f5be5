SELECT Category, total_revenue, total_discount,
       round(total_discount / nullif(total_revenue, 0) * 100, 2) AS discount_rate_pct
FROM (
    SELECT Category,
           CAST(sum(CAST(total_revenue AS DECIMAL(38,2))) AS DOUBLE) AS total_revenue,
           CAST(sum(CAST(total_discount_given AS DECIMAL(38,2))) AS DOUBLE) AS total_discount
    FROM gold_revenue_by_category_city
    GROUP BY Category
) s
ORDER BY discount_rate_pct DESC NULLS LAST, Category NULLS LAST
