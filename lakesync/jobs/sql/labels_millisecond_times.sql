-- Label rows with times cut to the millisecond.
SELECT * REPLACE (date_trunc('millisecond', adddatetime) AS adddatetime,
                  date_trunc('millisecond', deletedtime) AS deletedtime,
                  date_trunc('millisecond', updatetime) AS updatetime)
FROM label_snapshot
