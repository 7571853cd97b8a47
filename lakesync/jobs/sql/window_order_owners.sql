-- Owner and hand-over time of live window orders of report shops, chosen by platform category.
WITH o AS (
  SELECT o.*, s.category
  FROM order_snapshot o
  JOIN shops s ON upper(trim(s.ebayname, ' ')) = upper(trim(o.flytdetailshop, ' '))
  WHERE o.importdatetime >= TIMESTAMP '2020-04-26 00:00:00' AND o.sysevent IS DISTINCT FROM 'DELETE'
    AND s.companyid = 6 AND s.ebayname NOT IN ('1', '11')
), x AS (
  SELECT o.*, p.*
  FROM o
  LEFT JOIN order_items i ON i.part_dt = CAST(o.importdatetime AS DATE) AND i.order_id = o.id
    AND i.sale_amount_rank = 1 AND i.platform_id IN (1, 18, 24, 40, 65, 13, 63)
  LEFT JOIN products p ON p.product_id = i.product_id
)
SELECT x.id AS order_id,
  coalesce(CASE x.category WHEN 12 THEN x.productspecialerid WHEN 1 THEN x.bg_manager_id
    WHEN 18 THEN x.ys_manager_id WHEN 24 THEN x.nc_manager_id WHEN 40 THEN x.secrexy_manager_id
    WHEN 65 THEN x.koyye_manager_id WHEN 13 THEN x.ae_manager_id WHEN 63 THEN x.dev_manager_id
    ELSE x.productmanagerid END, 0) AS order_manager_id,
  coalesce(CASE x.category WHEN 12 THEN sp.username WHEN 1 THEN x.bg_manager_name
    WHEN 18 THEN x.ys_manager_name WHEN 24 THEN x.nc_manager_name WHEN 40 THEN x.secrexy_manager_name
    WHEN 65 THEN x.koyye_manager_name WHEN 13 THEN x.ae_manager_name WHEN 63 THEN x.dev_manager_name
    ELSE pm.username END, '') AS order_manager_name,
  CASE WHEN x.shipworksstoreid = 'MarketFBA.example' THEN x.importdatetime ELSE x.jjdate END AS jiaoji_time
FROM x
LEFT JOIN staff sp ON x.productspecialerid = sp.userid
LEFT JOIN staff pm ON x.productmanagerid = pm.userid
