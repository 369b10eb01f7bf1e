-- Orders with the feed's latest status where the feed knows the order.
WITH cur AS ({current})
SELECT o.order_id, coalesce(c.status, o.status) AS status,
       coalesce(c.status IS NOT NULL AND c.status <> lower(trim(o.status)), false) AS changed
FROM shop_orders o
LEFT JOIN cur c ON o.order_id = c.order_id
