SELECT o.Product_ID, p.Product_Name, p.Category, count(*) AS order_count,
       count(*) FILTER (WHERE o.Order_Status = 'Returned') AS returned_orders,
       (count(*) FILTER (WHERE o.Order_Status = 'Returned')) / CAST(count(*) AS DOUBLE) AS return_rate
FROM silver_orders o LEFT JOIN silver_products p ON o.Product_ID = p.Product_ID
WHERE o.Product_ID IS NOT NULL
GROUP BY o.Product_ID, p.Product_Name, p.Category
