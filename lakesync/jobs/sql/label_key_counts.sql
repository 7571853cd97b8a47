-- Label ids stored more than once, with their row counts.
SELECT labelid, count(*) AS n FROM label_snapshot GROUP BY labelid HAVING count(*) > 1
