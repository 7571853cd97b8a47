-- Distinct rows of the two shipment feeds whose self-send flag fits the feed.
SELECT stat_date, product_id, product_code, property_id, s_order_id, i_order_id, is_selfsend, is_fba
FROM shipments WHERE feed = 'platform' AND is_selfsend = 'no'
UNION
SELECT stat_date, product_id, product_code, property_id, s_order_id, i_order_id, is_selfsend, is_fba
FROM shipments WHERE feed = 'self' AND is_selfsend = 'yes'
