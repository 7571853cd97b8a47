-- Orders imported on or after 250 days before 2021-01-01.
SELECT id, importdatetime FROM order_snapshot WHERE importdatetime >= TIMESTAMP '2020-04-26 00:00:00'
