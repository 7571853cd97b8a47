-- Every label row.
SELECT * FROM label_snapshot
