-- Per known seller: latest purchase and distinct count of its delivered orders.
SELECT i.seller_id, max(o.purchased_at) AS last_sale_at, count(DISTINCT o.order_id) AS orders
FROM order_items i
JOIN shop_orders o ON i.order_id = o.order_id
WHERE o.status = 'delivered' AND i.seller_id IS NOT NULL
GROUP BY i.seller_id
