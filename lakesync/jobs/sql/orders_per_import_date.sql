-- Orders per import date; null is one group.
SELECT importdate, count(*) AS rows FROM order_snapshot GROUP BY importdate
