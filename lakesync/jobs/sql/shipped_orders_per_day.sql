-- Shipment lines and distinct non-null effective order ids per day and product.
SELECT stat_date, product_id, count(*) AS lines,
       count(DISTINCT CASE WHEN s_order_id = '' THEN i_order_id ELSE s_order_id END) AS send_orders
FROM shipments GROUP BY stat_date, product_id
