-- The 100 lowest order change offsets above 0.
SELECT * FROM order_feed WHERE primaryid > 0 ORDER BY primaryid LIMIT 100
