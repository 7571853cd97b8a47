-- Orders with their rank-1 items of the same day on seven platforms, then the product.
SELECT o.id AS order_id, i.product_id AS item_product_id, p.product_code, p.bg_manager_id
FROM order_snapshot o
LEFT JOIN order_items i ON i.part_dt = CAST(o.importdatetime AS DATE) AND i.order_id = o.id
  AND i.sale_amount_rank = 1 AND i.platform_id IN (1, 18, 24, 40, 65, 13, 63)
LEFT JOIN products p ON p.product_id = i.product_id
