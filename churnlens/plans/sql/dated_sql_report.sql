-- Delivered lines of the six months before each date by seller state, and those handed over late.
WITH lines AS (SELECT DISTINCT * FROM order_items)
SELECT CAST(c.g AS DATE) AS ref_date, s.state, count(*) AS lines,
       count(*) FILTER (o.shipped_at > i.shipping_limit_at) AS late_lines
FROM generate_series(DATE '{start}', DATE '{end}', INTERVAL 1 MONTH) c(g)
JOIN shop_orders o ON o.purchased_at >= c.g - INTERVAL 6 MONTH AND o.purchased_at < c.g
JOIN lines i ON i.order_id = o.order_id
LEFT JOIN (SELECT seller_id, min(state) AS state FROM sellers GROUP BY seller_id) s ON s.seller_id = i.seller_id
WHERE o.status = 'delivered'
GROUP BY 1, 2
