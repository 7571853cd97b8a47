-- The trimmed buyer id, or the order id when it is null or blank.
SELECT id, coalesce(nullif(trim(ebayuserid, ' '), ''), id) AS customer_id FROM order_snapshot
