-- Order columns at positions 10, 1 and 3.
SELECT totalprice, id, importdatetime FROM order_snapshot
