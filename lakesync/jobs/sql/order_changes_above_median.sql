-- Order changes strictly above the (lower) median offset, month first.
WITH bound AS (SELECT quantile_disc(primaryid, 0.5) AS last FROM order_feed)
SELECT substr(CAST(f.importdatetime AS VARCHAR), 1, 7) AS lake_pt, f.*
FROM order_feed f, bound WHERE f.primaryid > bound.last
