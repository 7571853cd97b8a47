-- Money and weights as decimal(18,4); values that do not fit are null.
SELECT id, TRY_CAST(totalprice AS DECIMAL(18, 4)) AS pay_amount, TRY_CAST(freight AS DECIMAL(18, 4)) AS freight,
       TRY_CAST(weight2 AS DECIMAL(18, 4)) AS weight2, TRY_CAST(volumeweight AS DECIMAL(18, 4)) AS volume_weight
FROM order_snapshot
