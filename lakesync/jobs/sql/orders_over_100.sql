-- Orders with a total price above 100.
SELECT id, importdate, totalprice FROM order_snapshot WHERE totalprice > 100
