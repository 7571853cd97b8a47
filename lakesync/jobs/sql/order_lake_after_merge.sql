-- The order lake after all order changes are merged by id as one batch.
-- Winner: highest version (null lowest), a change before the stored row on a tie, then the highest
-- change id.  A known id keeps its stored month; a new id takes its own.
WITH stored AS (
  SELECT *, substr(CAST(importdatetime AS VARCHAR), 1, 7) AS lake_pt FROM order_snapshot
), cand AS (
  SELECT *, 0 AS src, CAST(NULL AS BIGINT) AS seq FROM stored WHERE id IN (SELECT id FROM order_feed)
  UNION ALL BY NAME
  SELECT * EXCLUDE (primaryid), substr(CAST(importdatetime AS VARCHAR), 1, 7) AS lake_pt, 1 AS src,
         primaryid AS seq
  FROM order_feed
), ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY id ORDER BY modifytimestamp DESC NULLS LAST, src DESC, seq DESC) AS rn,
    bool_or(src = 0) OVER (PARTITION BY id) AS has_home,
    max(CASE WHEN src = 0 THEN lake_pt END) OVER (PARTITION BY id) AS home_pt
  FROM cand
), merged AS (
  SELECT * EXCLUDE (src, seq, rn, has_home, home_pt, lake_pt),
         CASE WHEN has_home THEN home_pt ELSE lake_pt END AS lake_pt
  FROM ranked WHERE rn = 1
  UNION ALL BY NAME
  SELECT * FROM stored WHERE id NOT IN (SELECT id FROM order_feed)
)
SELECT * REPLACE (CAST(importdatetime AS VARCHAR) AS importdatetime, CAST(jjdate AS VARCHAR) AS jjdate,
                  CAST(sortgentime AS VARCHAR) AS sortgentime, CAST(receivetime AS VARCHAR) AS receivetime,
                  CAST(saletime AS VARCHAR) AS saletime, CAST(paytime AS VARCHAR) AS paytime,
                  CAST(senddate AS VARCHAR) AS senddate, CAST(updatetime AS VARCHAR) AS updatetime)
FROM merged
