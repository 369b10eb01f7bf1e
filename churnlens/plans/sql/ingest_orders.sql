-- Orders with a key and a purchase time whose order_id appears on no other row.
WITH counts AS (
    SELECT order_id, count(*) AS n FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT o.*
FROM shop_orders o
JOIN counts c ON o.order_id = c.order_id
WHERE c.n = 1 AND o.purchased_at IS NOT NULL
