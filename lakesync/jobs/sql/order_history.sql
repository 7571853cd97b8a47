-- Every version of each order with the version that followed it; a change counts before a stored row of the same version.
WITH v AS (
  SELECT *, CAST(NULL AS BIGINT) AS primaryid FROM order_snapshot
  UNION ALL BY NAME
  SELECT * FROM order_feed
), once AS (
  SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY id, modifytimestamp ORDER BY primaryid DESC NULLS LAST) = 1
)
SELECT * EXCLUDE (primaryid), lead(modifytimestamp) OVER (PARTITION BY id ORDER BY modifytimestamp) AS next_version FROM once
