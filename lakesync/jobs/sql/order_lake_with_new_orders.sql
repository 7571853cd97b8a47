-- The order lake plus the new ids of the change rows, appended in lake shape.
WITH merged AS (
  SELECT *, substr(CAST(importdatetime AS VARCHAR), 1, 7) AS lake_pt FROM order_snapshot
  UNION ALL BY NAME
  SELECT * EXCLUDE (primaryid), substr(CAST(importdatetime AS VARCHAR), 1, 7) AS lake_pt FROM order_feed
  WHERE id NOT IN (SELECT id FROM order_snapshot)
)
SELECT * REPLACE (CAST(importdatetime AS VARCHAR) AS importdatetime, CAST(jjdate AS VARCHAR) AS jjdate,
                  CAST(sortgentime AS VARCHAR) AS sortgentime, CAST(receivetime AS VARCHAR) AS receivetime,
                  CAST(saletime AS VARCHAR) AS saletime, CAST(paytime AS VARCHAR) AS paytime,
                  CAST(senddate AS VARCHAR) AS senddate, CAST(updatetime AS VARCHAR) AS updatetime)
FROM merged
