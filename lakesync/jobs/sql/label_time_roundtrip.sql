-- Source times against their lake text, as whole epoch seconds, per time column.
WITH t AS (
  SELECT adddatetime AS a, CAST(CAST(adddatetime AS VARCHAR) AS TIMESTAMP) AS a2,
         deletedtime AS d, CAST(CAST(deletedtime AS VARCHAR) AS TIMESTAMP) AS d2,
         updatetime AS u, CAST(CAST(updatetime AS VARCHAR) AS TIMESTAMP) AS u2
  FROM label_snapshot
)
SELECT 'adddatetime' AS column_name, count(a) AS compared,
       count_if(a IS NOT NULL AND floor(epoch(a)) IS DISTINCT FROM floor(epoch(a2))) AS mismatches FROM t
UNION ALL
SELECT 'deletedtime', count(d), count_if(d IS NOT NULL AND floor(epoch(d)) IS DISTINCT FROM floor(epoch(d2))) FROM t
UNION ALL
SELECT 'updatetime', count(u), count_if(u IS NOT NULL AND floor(epoch(u)) IS DISTINCT FROM floor(epoch(u2))) FROM t
