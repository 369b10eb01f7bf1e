-- Per month of purchase: distinct sellers and orders with delivered lines, and their revenue.
SELECT CAST(date_trunc('month', o.purchased_at) AS DATE) AS month,
       count(DISTINCT i.seller_id) AS sellers,
       count(DISTINCT o.order_id) AS orders,
       CAST(sum(i.price) AS DOUBLE) AS revenue
FROM shop_orders o
JOIN order_items i ON o.order_id = i.order_id
WHERE o.status = 'delivered'
GROUP BY 1
