SELECT Category, Product_ID, Product_Name, units, rank_in_category
FROM (
    SELECT p.Category, p.Product_ID, p.Product_Name, u.units,
           CAST(rank() OVER (PARTITION BY p.Category ORDER BY u.units DESC) AS INTEGER) AS rank_in_category
    FROM silver_products p
    JOIN (SELECT Product_ID, CAST(sum(Quantity) AS BIGINT) AS units FROM silver_orders GROUP BY Product_ID) u
      ON p.Product_ID = u.Product_ID
    WHERE u.units IS NOT NULL
) r
WHERE rank_in_category <= 5
