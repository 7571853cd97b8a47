-- Order items as written one file per day.
SELECT *, 1 AS files FROM order_items
