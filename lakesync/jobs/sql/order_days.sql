-- Import day, month label, the window's first day and membership.
WITH w AS (SELECT CAST(DATE '2021-01-01' - INTERVAL 250 DAY AS DATE) AS window_start)
SELECT id, CAST(importdatetime AS DATE) AS part_dt, strftime(CAST(importdatetime AS DATE), '%Y-%m') AS month_label,
       w.window_start, importdatetime >= CAST(w.window_start AS TIMESTAMP) AS in_window
FROM order_snapshot, w
