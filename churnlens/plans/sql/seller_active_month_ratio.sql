-- Distinct month numbers with a delivered sale in [{lo}, {d}) per active seller, over six.
SELECT i.seller_id, count(DISTINCT month(o.purchased_at)) AS active_months,
       CAST(count(DISTINCT month(o.purchased_at)) AS DOUBLE) / 6 AS active_month_ratio
FROM shop_orders o
LEFT JOIN order_items i ON o.order_id = i.order_id
WHERE o.status = 'delivered'
  AND o.purchased_at >= TIMESTAMP '{lo} 00:00:00'
  AND o.purchased_at < TIMESTAMP '{d} 00:00:00'
GROUP BY i.seller_id
HAVING max(o.purchased_at) >= TIMESTAMP '{cut} 00:00:00'
