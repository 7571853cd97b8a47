-- The label table as loaded into the lake: times as text, update month appended.
SELECT * REPLACE (CAST(adddatetime AS VARCHAR) AS adddatetime, CAST(deletedtime AS VARCHAR) AS deletedtime,
                  CAST(updatetime AS VARCHAR) AS updatetime),
       substr(CAST(updatetime AS VARCHAR), 1, 7) AS lake_pt
FROM label_snapshot
