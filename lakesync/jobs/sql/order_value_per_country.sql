-- Orders and exact original order value per stored country text.
SELECT country, count(*) AS orders, CAST(sum(originaltotalprice) AS DECIMAL(29, 4)) AS order_value
FROM order_snapshot GROUP BY country
