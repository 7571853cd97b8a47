-- Month label and shop match key of each order.
SELECT id, substr(CAST(importdatetime AS VARCHAR), 1, 7) AS month, upper(trim(flytdetailshop, ' ')) AS shop_key
FROM order_snapshot
