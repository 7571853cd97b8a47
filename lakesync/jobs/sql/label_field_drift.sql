-- Top-level fields of landed label records against the label columns.
WITH rec AS (
  SELECT DISTINCT ON (kafka_partition, kafka_offset) kafka_partition, kafka_offset, kafka_ts, CAST(payload AS JSON) AS j
  FROM label_feed WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'
), seen AS (
  SELECT field, count(*) AS records, min(kafka_ts) AS first_seen, max(kafka_ts) AS last_seen
  FROM (SELECT kafka_ts, unnest(list_distinct(json_keys(j))) AS field FROM rec) GROUP BY field
), registered AS (SELECT column_name AS field FROM (DESCRIBE label_snapshot))
SELECT coalesce(r.field, s.field) AS field, r.field IS NOT NULL AS registered, coalesce(s.records, 0) AS records, first_seen, last_seen
FROM registered r FULL JOIN seen s ON s.field = r.field
