-- Daily sales per platform of the merged order lake; amounts are converted as in order_usd_amounts.
WITH lake AS ({orders}),
won AS (
  SELECT id, max(modifytimestamp) AS top FROM order_feed GROUP BY id
), changed AS (
  SELECT l.importdatetime AS now, s.importdatetime AS before
  FROM won JOIN lake l ON l.id = won.id LEFT JOIN order_snapshot s ON s.id = won.id
  WHERE s.id IS NULL OR s.modifytimestamp IS NULL OR won.top >= s.modifytimestamp
), days AS (
  SELECT CAST(CAST(now AS TIMESTAMP) AS DATE) AS d FROM changed
  UNION SELECT CAST(before AS DATE) FROM changed WHERE before IS NOT NULL
), r AS (
  SELECT CAST(updatetime AS DATE) AS rate_day, ratecn AS rate FROM rate_history WHERE code = 'USD'
  QUALIFY row_number() OVER (PARTITION BY code, CAST(updatetime AS DATE) ORDER BY updatetime DESC) = 1
), sold AS (
  SELECT DISTINCT l.id, CAST(CAST(l.importdatetime AS TIMESTAMP) AS DATE) AS part_dt, s.category AS platform_id,
         TRY_CAST(l.totalprice AS DECIMAL(18, 4)) AS amount
  FROM lake l JOIN shops s ON upper(trim(s.ebayname, ' ')) = upper(trim(l.flytdetailshop, ' '))
  WHERE l.sysevent IS DISTINCT FROM 'DELETE' AND s.companyid = 6 AND s.ebayname NOT IN ('1', '11')
), priced AS (
  SELECT sold.*, CASE WHEN amount IS NULL OR rate IS NULL OR rate = 0 THEN NULL ELSE
    (CAST(amount * 10000 AS HUGEINT) * CAST('200000000000000000000' AS HUGEINT) + CAST(rate * 1000000 AS HUGEINT))
    // (2 * CAST(rate * 1000000 AS HUGEINT)) END AS units
  FROM sold LEFT JOIN r ON r.rate_day = sold.part_dt
), summed AS (
  SELECT part_dt, platform_id, count(*) AS orders, CAST(sum(amount) AS DECIMAL(28, 4)) AS pay_amount, CAST(sum(units) AS HUGEINT) AS units
  FROM priced GROUP BY part_dt, platform_id
)
SELECT part_dt, platform_id, orders, pay_amount,
  CASE WHEN units IS NOT NULL THEN CAST(concat(CAST(units // CAST('1000000000000000000' AS HUGEINT) AS VARCHAR), '.',
              lpad(CAST(units % CAST('1000000000000000000' AS HUGEINT) AS VARCHAR), 18, '0')) AS DECIMAL(38, 18))
  END AS pay_amount_cn, part_dt IN (SELECT d FROM days) AS refreshed
FROM summed
