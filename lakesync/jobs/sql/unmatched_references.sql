-- Codes, staff ids and shop names of orders that no side table knows, with their orders and days.
WITH held AS (
  UNPIVOT (SELECT CAST(importdatetime AS DATE) AS day, CAST(state AS VARCHAR) AS state, CAST(countryid AS VARCHAR) AS countryid,
                  CAST(posttype AS VARCHAR) AS posttype, CAST(processcenterid AS VARCHAR) AS processcenterid,
                  CAST(paymenttype AS VARCHAR) AS paymenttype, CAST(productmanagerid AS VARCHAR) AS productmanagerid,
                  CAST(salesuserid AS VARCHAR) AS salesuserid, CAST(productspecialerid AS VARCHAR) AS productspecialerid,
                  upper(trim(flytdetailshop)) AS flytdetailshop
           FROM order_snapshot)
  ON COLUMNS(* EXCLUDE (day)) INTO NAME column_name VALUE value
)
SELECT column_name, value, count(*) AS orders, min(day) AS first_day, max(day) AS last_day FROM held h
WHERE CASE WHEN column_name = 'flytdetailshop' THEN value NOT IN (SELECT upper(trim(ebayname)) FROM shops)
           WHEN column_name IN ('productmanagerid', 'salesuserid', 'productspecialerid') THEN value NOT IN (SELECT CAST(userid AS VARCHAR) FROM staff)
           ELSE (CASE column_name WHEN 'countryid' THEN 'country' WHEN 'processcenterid' THEN 'processcenter' ELSE column_name END, value)
                NOT IN (SELECT (kind, CAST(code AS VARCHAR)) FROM code_lookup) END
GROUP BY column_name, value
