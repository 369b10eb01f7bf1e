-- Counts of the raw-table defects that change churn features.
SELECT 'orders_without_lines' AS check_name, count(*) AS defects
FROM shop_orders o WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = o.order_id)
UNION ALL
SELECT 'orphan_lines', count(*)
FROM order_items i WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)
UNION ALL
SELECT 'unknown_seller_lines', count(*)
FROM order_items i WHERE NOT EXISTS (SELECT 1 FROM sellers s WHERE s.seller_id = i.seller_id)
UNION ALL
SELECT 'unknown_product_lines', count(*)
FROM order_items i
WHERE i.product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id)
UNION ALL
SELECT 'repeated_line_rows',
       (SELECT count(*) FROM order_items) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items))
UNION ALL
SELECT 'repeated_seller_keys', count(*)
FROM (SELECT seller_id FROM sellers GROUP BY seller_id HAVING count(*) > 1)
UNION ALL
SELECT 'null_product_lines', count(*) FROM order_items WHERE product_id IS NULL
UNION ALL
SELECT 'nonstandard_status_orders', count(*) FROM shop_orders WHERE status <> lower(trim(status))
