-- Each order change with its own month, its id's stored month and the month it goes to.
SELECT f.primaryid, f.id, substr(CAST(f.importdatetime AS VARCHAR), 1, 7) AS incoming_pt,
       substr(CAST(o.importdatetime AS VARCHAR), 1, 7) AS home_pt,
       coalesce(substr(CAST(o.importdatetime AS VARCHAR), 1, 7), substr(CAST(f.importdatetime AS VARCHAR), 1, 7))
         AS target_pt
FROM order_feed f LEFT JOIN order_snapshot o ON o.id = f.id
