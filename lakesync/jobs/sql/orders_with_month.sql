-- Orders with their import month appended.
SELECT *, substr(CAST(importdatetime AS VARCHAR), 1, 7) AS lake_pt FROM order_snapshot
