-- Label rows with their update month appended; types unchanged.
SELECT *, substr(CAST(updatetime AS VARCHAR), 1, 7) AS lake_pt FROM label_snapshot
