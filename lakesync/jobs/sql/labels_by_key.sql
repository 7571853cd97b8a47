-- Every row of the listed label ids.
SELECT * FROM label_snapshot WHERE labelid IN (300000000, 300000004, 300000008, 1)
