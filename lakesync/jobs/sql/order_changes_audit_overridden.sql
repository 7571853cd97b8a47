-- Order changes with the audit columns replaced and the version as bigint.
SELECT * REPLACE ('0' AS hrowkey, '0' AS sysevent, CAST(0 AS BIGINT) AS record_timemillis,
                  CAST(modifytimestamp AS BIGINT) AS modifytimestamp)
FROM order_feed
