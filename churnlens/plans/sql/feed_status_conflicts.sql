-- Orders whose latest feed status differs from the stored status, both normalised.
WITH cur AS ({current})
SELECT o.order_id, o.status AS order_status, c.status AS feed_status, c.status_at
FROM shop_orders o
JOIN cur c ON o.order_id = c.order_id
WHERE lower(trim(o.status)) <> c.status
