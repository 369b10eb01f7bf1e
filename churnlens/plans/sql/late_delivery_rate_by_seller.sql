-- Per known seller: delivered orders in [{lo}, {d}), those delivered late, and the share.
WITH per_order AS (
    SELECT DISTINCT i.seller_id, o.order_id,
           CASE WHEN o.delivered_at > o.promised_at THEN 1 ELSE 0 END AS late
    FROM shop_orders o
    JOIN order_items i ON o.order_id = i.order_id
    WHERE o.status = 'delivered'
      AND o.purchased_at >= TIMESTAMP '{lo} 00:00:00'
      AND o.purchased_at < TIMESTAMP '{d} 00:00:00'
      AND i.seller_id IS NOT NULL
)
SELECT seller_id, count(*) AS orders, CAST(sum(late) AS BIGINT) AS late_orders,
       CAST(sum(late) AS DOUBLE) / count(*) AS late_rate
FROM per_order
GROUP BY seller_id
