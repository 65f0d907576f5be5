WITH queue AS (
    SELECT o.Order_ID, o.Product_ID, o.Order_Date, o.Quantity, greatest(coalesce(p.Stock_Quantity, 0), 0) AS stock,
           sum(o.Quantity) OVER (PARTITION BY o.Product_ID ORDER BY o.Order_Date NULLS LAST, o.Order_ID) - o.Quantity AS ahead
    FROM merged_orders o LEFT JOIN silver_products p ON o.Product_ID = p.Product_ID
    WHERE o.Order_Status = 'Pending' AND o.Quantity > 0
), served AS (
    SELECT *, least(Quantity, greatest(stock - ahead, 0))::INTEGER AS allocated_quantity FROM queue
)
SELECT Order_ID, Product_ID, Order_Date, Quantity, allocated_quantity, Quantity - allocated_quantity AS short_quantity FROM served
