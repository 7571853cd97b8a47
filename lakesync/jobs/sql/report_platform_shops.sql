-- Shops of company 6 on the listed platforms other than 3, junk names excluded.
SELECT * FROM shops
WHERE companyid = 6 AND ebayname NOT IN ('1', '11') AND category <> 3
  AND category IN (1, 12, 13, 18, 24, 40, 63, 65)
