-- Order amounts converted with the last USD rate of the same day, rounded half up at 18 places.
-- The division runs on unscaled integers, since decimal division here would use doubles.
WITH r AS (
  SELECT CAST(updatetime AS DATE) AS rate_day, ratecn FROM rate_history WHERE code = 'USD'
  QUALIFY row_number() OVER (PARTITION BY code, CAST(updatetime AS DATE) ORDER BY updatetime DESC) = 1
), j AS (
  SELECT o.id AS order_id, TRY_CAST(o.totalprice AS DECIMAL(18, 4)) AS pay_amount, r.ratecn AS rate
  FROM order_snapshot o LEFT JOIN r ON CAST(o.importdatetime AS DATE) = r.rate_day
), q AS (
  SELECT *, CASE WHEN pay_amount IS NULL OR rate IS NULL OR rate = 0 THEN NULL ELSE
    (CAST(pay_amount * 10000 AS HUGEINT) * CAST('200000000000000000000' AS HUGEINT) + CAST(rate * 1000000 AS HUGEINT))
    // (2 * CAST(rate * 1000000 AS HUGEINT)) END AS units
  FROM j
)
SELECT order_id, pay_amount, rate,
  CASE WHEN units IS NOT NULL THEN CAST(concat(CAST(units // CAST('1000000000000000000' AS HUGEINT) AS VARCHAR), '.',
              lpad(CAST(units % CAST('1000000000000000000' AS HUGEINT) AS VARCHAR), 18, '0')) AS DECIMAL(38, 18))
  END AS pay_amount_cn
FROM q
