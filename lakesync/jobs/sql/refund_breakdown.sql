-- Shipped, refunded and per-reason refunded orders per (day, product id, product code) for
-- platform-fulfilled shipments, without the run-time column.
WITH shipped AS (
  SELECT DISTINCT stat_date, product_id, product_code, property_id,
         CASE WHEN s_order_id = '' THEN i_order_id ELSE s_order_id END AS eo
  FROM shipments
  WHERE ((feed = 'platform' AND is_selfsend = 'no') OR (feed = 'self' AND is_selfsend = 'yes')) AND is_fba = 'yes'
), j AS (
  SELECT s.*, r.order_id AS rid, r.lable_sub
  FROM shipped s LEFT JOIN refunds r
    ON r.order_id = s.eo AND r.product_id = s.product_id AND r.property_id = s.property_id AND r.is_delivery = 'yes'
)
SELECT stat_date, product_id, product_code,
  count(DISTINCT eo) AS send_orders,
  count(DISTINCT rid) AS refund_orders,
  count(DISTINCT CASE WHEN lable_sub = 'too large' AND rid <> '' THEN rid END) AS too_large_orders,
  count(DISTINCT CASE WHEN lable_sub = 'too small' AND rid <> '' THEN rid END) AS too_small_orders,
  count(DISTINCT CASE WHEN lable_sub = 'dislikes fabric' AND rid <> '' THEN rid END) AS fabric_orders,
  count(DISTINCT CASE WHEN lable_sub = 'dislikes colour' AND rid <> '' THEN rid END) AS colour_orders,
  count(DISTINCT CASE WHEN lable_sub = 'not as described' AND rid <> '' THEN rid END) AS not_described_orders,
  count(DISTINCT CASE WHEN lable_sub = 'poor quality' AND rid <> '' THEN rid END) AS quality_orders,
  count(DISTINCT CASE WHEN lable_sub = 'defective' AND rid <> '' THEN rid END) AS defect_orders,
  count(DISTINCT CASE WHEN lable_sub IS NOT NULL AND rid <> '' AND lable_sub NOT IN ('too large', 'too small',
    'dislikes fabric', 'dislikes colour', 'not as described', 'poor quality', 'defective') THEN rid END)
    AS other_orders
FROM j GROUP BY stat_date, product_id, product_code
