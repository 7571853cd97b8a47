-- Every shipment row with its matching delivered refunds, or nulls.
WITH s AS (SELECT *, CASE WHEN s_order_id = '' THEN i_order_id ELSE s_order_id END AS eo FROM shipments)
SELECT s.eo, s.product_id, s.property_id, r.order_id AS refund_order_id, r.lable_sub
FROM s LEFT JOIN refunds r
  ON r.order_id = s.eo AND r.product_id = s.product_id AND r.property_id = s.property_id AND r.is_delivery = 'yes'
