-- Staff names of the order's three roles.
SELECT o.id AS order_id, a.username AS product_manager_name, b.username AS sales_user_name,
       c.username AS product_specialer_name
FROM order_snapshot o
LEFT JOIN staff a ON o.productmanagerid = a.userid
LEFT JOIN staff b ON o.salesuserid = b.userid
LEFT JOIN staff c ON o.productspecialerid = c.userid
