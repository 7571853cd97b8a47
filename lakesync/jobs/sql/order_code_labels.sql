-- Labels of five order codes; unknown or null codes give ''.
SELECT id AS order_id,
  CASE setting WHEN 'holdup' THEN 'intercept requested' WHEN 'repeat' THEN 'resend requested'
               WHEN 'return' THEN 'return requested' ELSE '' END AS setting_name,
  CASE deliverywarehouse WHEN 0 THEN 'default' WHEN 1 THEN 'express partner' WHEN 2 THEN 'premium goods'
       WHEN 3 THEN 'HBA' WHEN 4 THEN 'FBJ' WHEN 5 THEN 'FBL' WHEN 6 THEN 'FBC' WHEN 7 THEN 'FBW'
       WHEN 8 THEN 'FBA' WHEN 9 THEN 'FBY' ELSE '' END AS delivery_warehouse,
  CASE channeltrackstatus WHEN 0 THEN 'default' WHEN 1 THEN 'trackable' WHEN 2 THEN 'delivery required'
       WHEN 3 THEN 'WE order' ELSE '' END AS channel_track_status,
  CASE ordersourcetype WHEN 0 THEN 'interface' WHEN 1 THEN 'manual entry' WHEN 2 THEN 'manual import'
       ELSE '' END AS order_source_type,
  CASE shipworksstoreid WHEN 'MarketFBA.example' THEN 'FBA' WHEN 'Market.example' THEN 'FBM' ELSE '' END AS is_fba
FROM order_snapshot
