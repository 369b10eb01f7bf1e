-- Distinct orders of any status per seller purchased in [{d}, {hi}).
SELECT i.seller_id, count(DISTINCT o.order_id) AS future_orders
FROM shop_orders o
LEFT JOIN order_items i ON o.order_id = i.order_id
WHERE o.purchased_at >= TIMESTAMP '{d} 00:00:00'
  AND o.purchased_at < TIMESTAMP '{hi} 00:00:00'
GROUP BY i.seller_id
