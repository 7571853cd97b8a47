-- Label rows of the full load with their write metadata.
SELECT *, substr(CAST(updatetime AS VARCHAR), 1, 7) AS lake_pt, CAST(0 AS BIGINT) AS _lake_batch_id,
       CAST(labelid AS VARCHAR) AS _lake_record_key, substr(CAST(updatetime AS VARCHAR), 1, 7) AS _lake_partition
FROM label_snapshot
