-- Order changes above offset 0 in change-record shape: month first, times as text, audit overrides.
SELECT substr(CAST(importdatetime AS VARCHAR), 1, 7) AS lake_pt,
  * REPLACE (CAST(modifytimestamp AS BIGINT) AS modifytimestamp, CAST(importdatetime AS VARCHAR) AS importdatetime,
             '0' AS sysevent, '0' AS hrowkey, CAST(0 AS BIGINT) AS record_timemillis,
             CAST(jjdate AS VARCHAR) AS jjdate, CAST(sortgentime AS VARCHAR) AS sortgentime,
             CAST(receivetime AS VARCHAR) AS receivetime, CAST(saletime AS VARCHAR) AS saletime,
             CAST(paytime AS VARCHAR) AS paytime, CAST(senddate AS VARCHAR) AS senddate,
             CAST(updatetime AS VARCHAR) AS updatetime)
FROM order_feed WHERE primaryid > 0
