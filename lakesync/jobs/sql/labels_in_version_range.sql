-- Label rows with a version in the check range, both ends inclusive.
SELECT * FROM label_snapshot WHERE modifytimestamp BETWEEN 5700000000000 AND 5800000000000
