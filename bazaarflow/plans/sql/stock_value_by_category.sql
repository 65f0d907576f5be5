SELECT g.Category, count(*) AS products, CAST(sum(g.Stock_Quantity) AS BIGINT) AS stock_units,
       CAST(sum(CAST(g.Stock_Quantity * p.Selling_Price AS DECIMAL(38,6))) AS DOUBLE) AS stock_value,
       count(*) FILTER (WHERE g.stock_status = 'CRITICAL') AS critical_products,
       count(*) FILTER (WHERE g.stock_status = 'LOW') AS low_products
FROM gold_stock_risk g LEFT JOIN silver_products p ON g.Product_ID = p.Product_ID
GROUP BY g.Category
