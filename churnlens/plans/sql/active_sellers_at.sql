-- Sellers whose last delivered sale in [{lo}, {d}) is at or after {cut}.
SELECT i.seller_id, max(o.purchased_at) AS last_sale_at
FROM shop_orders o
LEFT JOIN order_items i ON o.order_id = i.order_id
WHERE o.status = 'delivered'
  AND o.purchased_at >= TIMESTAMP '{lo} 00:00:00'
  AND o.purchased_at < TIMESTAMP '{d} 00:00:00'
GROUP BY i.seller_id
HAVING max(o.purchased_at) >= TIMESTAMP '{cut} 00:00:00'
