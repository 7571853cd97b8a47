-- Every landed label record, decoded under the label schema, with its validity and reason.
-- Valid: a JSON object whose fields convert to the column types and whose labelid is not null.
WITH rec AS (
  SELECT kafka_partition, kafka_offset, kafka_ts, payload,
         CASE WHEN payload IS NOT NULL AND json_valid(payload) THEN CAST(payload AS JSON) END AS j
  FROM label_feed
), dec AS (
  SELECT kafka_partition, kafka_offset, kafka_ts, payload, j,
    TRY_CAST(j->>'labelid' AS BIGINT) AS labelid, j->>'hrowkey' AS hrowkey,
    TRY_CAST(j->>'productid' AS BIGINT) AS productid, TRY_CAST(j->>'propertyid' AS BIGINT) AS propertyid,
    j->>'customerlabel' AS customerlabel, j->>'keywords' AS keywords, j->>'title' AS title,
    j->>'productcode' AS productcode, j->>'language' AS language, j->>'adduser' AS adduser,
    TRY_STRPTIME(j->>'adddatetime', '%Y-%m-%d %H:%M:%S.%g') AS adddatetime,
    TRY_CAST(j->>'enabled' AS INTEGER) AS enabled, j->>'upc' AS upc, j->>'amazoneuser' AS amazoneuser,
    j->>'amazonetitle' AS amazonetitle, TRY_CAST(j->>'amazoneprice' AS DECIMAL(30, 10)) AS amazoneprice,
    j->>'amazonisnotonline' AS amazonisnotonline, TRY_CAST(j->>'smtisnotonline' AS BIGINT) AS smtisnotonline,
    TRY_CAST(j->>'amazonshiparea' AS BIGINT) AS amazonshiparea,
    TRY_CAST(j->>'autochangeprice' AS INTEGER) AS autochangeprice,
    TRY_CAST(j->>'lastsynctime' AS BIGINT) AS lastsynctime, TRY_CAST(j->>'isdeleted' AS INTEGER) AS isdeleted,
    TRY_CAST(j->>'deleteduserid' AS BIGINT) AS deleteduserid,
    TRY_STRPTIME(j->>'deletedtime', '%Y-%m-%d %H:%M:%S.%g') AS deletedtime,
    TRY_CAST(j->>'modifytimestamp' AS BIGINT) AS modifytimestamp, j->>'sysevent' AS sysevent,
    TRY_CAST(j->>'record_timemillis' AS BIGINT) AS record_timemillis,
    TRY_STRPTIME(j->>'updatetime', '%Y-%m-%d %H:%M:%S.%g') AS updatetime,
    j->>'labelsource' AS labelsource
  FROM rec
)
SELECT * EXCLUDE (j),
  CASE WHEN payload IS NULL THEN 'null_payload'
       WHEN j IS NULL OR json_type(j) <> 'OBJECT' OR labelid IS NULL
         OR (j->>'productid' IS NOT NULL AND productid IS NULL)
         OR (j->>'propertyid' IS NOT NULL AND propertyid IS NULL)
         OR (j->>'adddatetime' IS NOT NULL AND adddatetime IS NULL)
         OR (j->>'enabled' IS NOT NULL AND enabled IS NULL)
         OR (j->>'amazoneprice' IS NOT NULL AND amazoneprice IS NULL)
         OR (j->>'smtisnotonline' IS NOT NULL AND smtisnotonline IS NULL)
         OR (j->>'amazonshiparea' IS NOT NULL AND amazonshiparea IS NULL)
         OR (j->>'autochangeprice' IS NOT NULL AND autochangeprice IS NULL)
         OR (j->>'lastsynctime' IS NOT NULL AND lastsynctime IS NULL)
         OR (j->>'isdeleted' IS NOT NULL AND isdeleted IS NULL)
         OR (j->>'deleteduserid' IS NOT NULL AND deleteduserid IS NULL)
         OR (j->>'deletedtime' IS NOT NULL AND deletedtime IS NULL)
         OR (j->>'modifytimestamp' IS NOT NULL AND modifytimestamp IS NULL)
         OR (j->>'record_timemillis' IS NOT NULL AND record_timemillis IS NULL)
         OR (j->>'updatetime' IS NOT NULL AND updatetime IS NULL)
       THEN 'malformed' END AS reason
FROM dec
