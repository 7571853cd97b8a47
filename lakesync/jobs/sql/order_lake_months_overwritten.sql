-- The order lake after every change row (lake shape) is written over the months it holds.
WITH new_rows AS (
  SELECT * EXCLUDE (primaryid), substr(CAST(importdatetime AS VARCHAR), 1, 7) AS lake_pt FROM order_feed
), merged AS (
  SELECT *, substr(CAST(importdatetime AS VARCHAR), 1, 7) AS lake_pt FROM order_snapshot
  WHERE substr(CAST(importdatetime AS VARCHAR), 1, 7) NOT IN (SELECT lake_pt FROM new_rows)
  UNION ALL BY NAME
  SELECT * FROM new_rows
)
SELECT * REPLACE (CAST(importdatetime AS VARCHAR) AS importdatetime, CAST(jjdate AS VARCHAR) AS jjdate,
                  CAST(sortgentime AS VARCHAR) AS sortgentime, CAST(receivetime AS VARCHAR) AS receivetime,
                  CAST(saletime AS VARCHAR) AS saletime, CAST(paytime AS VARCHAR) AS paytime,
                  CAST(senddate AS VARCHAR) AS senddate, CAST(updatetime AS VARCHAR) AS updatetime)
FROM merged
