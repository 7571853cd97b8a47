-- Page of each order change above offset 0 in pages of 100,000, and the final offset.
SELECT primaryid, CAST(ceil(row_number() OVER (ORDER BY primaryid) / 100000.0) AS INTEGER) AS page,
       max(primaryid) OVER () AS final_offset
FROM order_feed WHERE primaryid > 0
