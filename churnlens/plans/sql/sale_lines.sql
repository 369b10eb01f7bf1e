-- Delivered orders purchased in [{lo}, {d}) with every line and both lookups, and the late flag.
SELECT o.order_id, o.purchased_at,
       CAST(CASE WHEN o.delivered_at > o.promised_at THEN 1 ELSE 0 END AS INTEGER) AS late,
       i.seller_id, i.product_id, i.price, i.freight, s.state, p.category
FROM shop_orders o
LEFT JOIN order_items i ON o.order_id = i.order_id
LEFT JOIN sellers s ON i.seller_id = s.seller_id
LEFT JOIN products p ON i.product_id = p.product_id
WHERE o.status = 'delivered'
  AND o.purchased_at >= TIMESTAMP '{lo} 00:00:00'
  AND o.purchased_at < TIMESTAMP '{d} 00:00:00'
