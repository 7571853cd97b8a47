-- Order columns under report names; the shop name trimmed of spaces.
SELECT id AS order_id, importdatetime AS import_time, trim(flytdetailshop, ' ') AS shop_name,
       paymenttype AS pay_type_id, state AS order_status_id, countryid AS country_id
FROM order_snapshot
