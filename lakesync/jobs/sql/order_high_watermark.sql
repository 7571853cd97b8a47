-- The largest order version.
SELECT 'order_snapshot' AS table_name, 'modifytimestamp' AS offset_column, max(modifytimestamp) AS high_watermark
FROM order_snapshot
