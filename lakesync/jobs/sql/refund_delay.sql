-- Platform-fulfilled shipped lines per month, and those refunded within so many days; null while later refunds can still count.
WITH line AS (
  SELECT DISTINCT stat_date, CASE WHEN s_order_id = '' THEN i_order_id ELSE s_order_id END AS eo, product_id, property_id
  FROM shipments
  WHERE ((feed = 'platform' AND is_selfsend = 'no') OR (feed = 'self' AND is_selfsend = 'yes')) AND is_fba = 'yes'
), delay AS (
  SELECT l.stat_date, (SELECT min(CAST(r.refund_time AS DATE)) FROM refunds r
    WHERE r.order_id = l.eo AND r.product_id = l.product_id AND r.property_id = l.property_id
      AND r.is_delivery = 'yes' AND CAST(r.refund_time AS DATE) >= l.stat_date) - l.stat_date AS days
  FROM line l WHERE eo IS NOT NULL
), m AS (
  SELECT strftime(stat_date, '%Y-%m') AS ship_month, last_day(max(stat_date)) AS month_end,
         (SELECT max(CAST(refund_time AS DATE)) FROM refunds) AS known, count(*) AS lines,
         count_if(days <= 7) AS d7, count_if(days <= 14) AS d14, count_if(days <= 30) AS d30, count_if(days <= 60) AS d60
  FROM delay GROUP BY ALL
)
SELECT ship_month, lines, CASE WHEN month_end + 7 <= known THEN d7 END AS refunded_7, CASE WHEN month_end + 14 <= known THEN d14 END AS refunded_14,
       CASE WHEN month_end + 30 <= known THEN d30 END AS refunded_30, CASE WHEN month_end + 60 <= known THEN d60 END AS refunded_60
FROM m
