-- Live window orders joined to report shops on the trimmed, upper-cased name.
SELECT o.id AS order_id, s.ebayid AS shop_id, s.category AS platform_id
FROM order_snapshot o
JOIN shops s ON upper(trim(s.ebayname, ' ')) = upper(trim(o.flytdetailshop, ' '))
WHERE o.importdatetime >= TIMESTAMP '2020-04-26 00:00:00' AND o.sysevent IS DISTINCT FROM 'DELETE'
  AND s.companyid = 6 AND s.ebayname NOT IN ('1', '11')
