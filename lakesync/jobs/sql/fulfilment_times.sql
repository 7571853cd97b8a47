-- Live orders per import month and post type, with median seconds from payment to hand-over, dispatch and receipt.
WITH o AS (
  SELECT strftime(importdatetime, '%Y-%m') AS import_month, coalesce(posttype, 0) AS post_type_id,
         CAST(floor(epoch(paytime)) AS BIGINT) AS paid,
         CAST(floor(epoch(CASE WHEN shipworksstoreid = 'MarketFBA.example' THEN importdatetime ELSE jjdate END)) AS BIGINT) AS handed,
         CAST(floor(epoch(senddate)) AS BIGINT) AS sent, CAST(floor(epoch(receivetime)) AS BIGINT) AS received
  FROM order_snapshot WHERE sysevent IS DISTINCT FROM 'DELETE'
), g AS (
  SELECT import_month, post_type_id, count(*) AS orders, quantile_disc(handed - paid, 0.5) AS handover_seconds,
         quantile_disc(sent - paid, 0.5) AS send_seconds, quantile_disc(received - paid, 0.5) AS receive_seconds
  FROM o GROUP BY import_month, post_type_id
)
SELECT import_month, post_type_id, coalesce(c.name, '') AS post_type_name, orders, handover_seconds, send_seconds, receive_seconds
FROM g LEFT JOIN code_lookup c ON c.kind = 'posttype' AND c.code = post_type_id
