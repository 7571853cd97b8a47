-- Label rows in total and with a version in the check range.
SELECT count(*) AS total_rows,
       count_if(modifytimestamp BETWEEN 5700000000000 AND 5800000000000) AS range_rows
FROM label_snapshot
