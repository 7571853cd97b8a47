-- Distinct refunded orders per product, overall and per reason; '' ids count in no reason.
SELECT product_id,
  count(DISTINCT order_id) AS refund_orders,
  count(DISTINCT CASE WHEN lable_sub = 'too large' AND order_id <> '' THEN order_id END) AS too_large_orders,
  count(DISTINCT CASE WHEN lable_sub = 'too small' AND order_id <> '' THEN order_id END) AS too_small_orders,
  count(DISTINCT CASE WHEN lable_sub = 'dislikes fabric' AND order_id <> '' THEN order_id END) AS fabric_orders,
  count(DISTINCT CASE WHEN lable_sub = 'dislikes colour' AND order_id <> '' THEN order_id END) AS colour_orders,
  count(DISTINCT CASE WHEN lable_sub = 'not as described' AND order_id <> '' THEN order_id END) AS not_described_orders,
  count(DISTINCT CASE WHEN lable_sub = 'poor quality' AND order_id <> '' THEN order_id END) AS quality_orders,
  count(DISTINCT CASE WHEN lable_sub = 'defective' AND order_id <> '' THEN order_id END) AS defect_orders,
  count(DISTINCT CASE WHEN lable_sub IS NOT NULL AND order_id <> '' AND lable_sub NOT IN ('too large', 'too small',
    'dislikes fabric', 'dislikes colour', 'not as described', 'poor quality', 'defective') THEN order_id END)
    AS other_orders
FROM refunds GROUP BY product_id
