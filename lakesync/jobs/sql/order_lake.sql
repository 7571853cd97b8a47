-- The order table as loaded into the lake: times as text, import month appended.
SELECT * REPLACE (CAST(importdatetime AS VARCHAR) AS importdatetime, CAST(jjdate AS VARCHAR) AS jjdate,
                  CAST(sortgentime AS VARCHAR) AS sortgentime, CAST(receivetime AS VARCHAR) AS receivetime,
                  CAST(saletime AS VARCHAR) AS saletime, CAST(paytime AS VARCHAR) AS paytime,
                  CAST(senddate AS VARCHAR) AS senddate, CAST(updatetime AS VARCHAR) AS updatetime),
       substr(CAST(importdatetime AS VARCHAR), 1, 7) AS lake_pt
FROM order_snapshot
