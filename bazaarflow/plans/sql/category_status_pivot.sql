SELECT p.Category,
       count(*) FILTER (WHERE o.Order_Status = 'Delivered') AS delivered,
       count(*) FILTER (WHERE o.Order_Status = 'Shipped') AS shipped,
       count(*) FILTER (WHERE o.Order_Status = 'Pending') AS pending,
       count(*) FILTER (WHERE o.Order_Status = 'Returned') AS returned,
       count(*) FILTER (WHERE o.Order_Status = 'Cancelled') AS cancelled,
       count(*) FILTER (WHERE o.Order_Status IS NULL
                        OR o.Order_Status NOT IN ('Delivered', 'Shipped', 'Pending', 'Returned', 'Cancelled')) AS other_status
FROM silver_orders o LEFT JOIN silver_products p ON o.Product_ID = p.Product_ID
GROUP BY p.Category
