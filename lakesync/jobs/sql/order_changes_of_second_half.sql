-- Order rows that the later half of the changes adds or replaces in the lake merged with the earlier half.
WITH f AS (
  SELECT *, row_number() OVER (ORDER BY primaryid) <= (SELECT count(*) // 2 FROM order_feed) AS early FROM order_feed
), found AS (
  SELECT id, modifytimestamp, substr(CAST(importdatetime AS VARCHAR), 1, 7) AS pt, 0 AS src, CAST(NULL AS BIGINT) AS seq FROM order_snapshot
  UNION ALL
  SELECT id, modifytimestamp, substr(CAST(importdatetime AS VARCHAR), 1, 7), 1, primaryid FROM f WHERE early
), held AS (
  SELECT id, modifytimestamp AS version,
         coalesce(max(CASE WHEN src = 0 THEN pt END) OVER (PARTITION BY id), pt) AS pt
  FROM found QUALIFY row_number() OVER (PARTITION BY id ORDER BY modifytimestamp DESC NULLS LAST, src DESC, seq DESC) = 1
), late AS (
  SELECT * FROM f WHERE NOT early
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY modifytimestamp DESC NULLS LAST, primaryid DESC) = 1
)
SELECT l.* EXCLUDE (primaryid, early)
         REPLACE (CAST(importdatetime AS VARCHAR) AS importdatetime, CAST(jjdate AS VARCHAR) AS jjdate,
                  CAST(sortgentime AS VARCHAR) AS sortgentime, CAST(receivetime AS VARCHAR) AS receivetime,
                  CAST(saletime AS VARCHAR) AS saletime, CAST(paytime AS VARCHAR) AS paytime,
                  CAST(senddate AS VARCHAR) AS senddate, CAST(updatetime AS VARCHAR) AS updatetime),
       coalesce(h.pt, substr(CAST(l.importdatetime AS VARCHAR), 1, 7)) AS lake_pt, h.version AS previous_version
FROM late l LEFT JOIN held h ON h.id = l.id
WHERE h.id IS NULL OR h.version IS NULL OR l.modifytimestamp >= h.version
