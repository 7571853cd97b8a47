-- Order changes not marked exactly DELETE.
SELECT * FROM order_feed WHERE sysevent IS DISTINCT FROM 'DELETE'
