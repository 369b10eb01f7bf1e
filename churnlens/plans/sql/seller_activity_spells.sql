-- Runs of consecutive months with delivered sales per seller: a run starts where the month before has none.
WITH months AS (
    SELECT i.seller_id, date_trunc('month', o.purchased_at) AS month, count(DISTINCT o.order_id) AS orders
    FROM shop_orders o JOIN order_items i USING (order_id)
    WHERE o.status = 'delivered' AND i.seller_id IS NOT NULL
    GROUP BY ALL
), starts AS (
    SELECT m.seller_id, m.month AS first_month,
           lead(m.month) OVER (PARTITION BY m.seller_id ORDER BY m.month) AS next_start
    FROM months m
    WHERE NOT EXISTS (SELECT 1 FROM months p WHERE p.seller_id = m.seller_id AND p.month = m.month - INTERVAL 1 MONTH)
), spells AS (
    SELECT s.seller_id, s.first_month, s.next_start, count(*) AS months, sum(m.orders) AS orders
    FROM starts s JOIN months m
      ON m.seller_id = s.seller_id AND m.month >= s.first_month AND (s.next_start IS NULL OR m.month < s.next_start)
    GROUP BY ALL
)
SELECT seller_id, CAST(first_month AS DATE) AS first_month, months, orders,
       date_diff('month', first_month, next_start) - months AS pause_months
FROM spells
