-- Whole epoch seconds (UTC) of each order's import and send time.
SELECT id, CAST(floor(epoch_us(importdatetime) / 1000000) AS BIGINT) AS import_epoch,
       CAST(floor(epoch_us(senddate) / 1000000) AS BIGINT) AS send_epoch
FROM order_snapshot
