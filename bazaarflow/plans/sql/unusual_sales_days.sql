WITH counted AS (
    SELECT p.Category, o.Order_Date AS order_date
    FROM silver_orders o LEFT JOIN silver_products p ON o.Product_ID = p.Product_ID
    WHERE o.Order_Date IS NOT NULL
), days AS (
    SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS order_date FROM counted
), daily AS (
    SELECT c.Category, d.order_date,
           (SELECT count(*) FROM counted x WHERE x.Category IS NOT DISTINCT FROM c.Category AND x.order_date = d.order_date) AS order_count
    FROM (SELECT DISTINCT Category FROM counted) c CROSS JOIN days d
), compared AS (
    SELECT a.Category, a.order_date, a.order_count, list(b.order_count) AS others, median(b.order_count) AS expected_orders
    FROM daily a JOIN daily b ON a.Category IS NOT DISTINCT FROM b.Category AND a.order_date <> b.order_date
         AND (a.order_date - b.order_date) % 7 = 0 AND abs(a.order_date - b.order_date) <= 56
    GROUP BY a.Category, a.order_date, a.order_count
    HAVING count(*) >= 8
), judged AS (
    SELECT *, greatest(list_aggregate(list_transform(others, lambda n: abs(n - expected_orders)), 'median'), 1.0) AS spread FROM compared
)
SELECT Category, order_date, order_count, expected_orders, spread FROM judged WHERE abs(order_count - expected_orders) > 6 * spread
