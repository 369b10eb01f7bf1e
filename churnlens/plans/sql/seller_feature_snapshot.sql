-- Seller feature snapshot at {d}: delivered orders purchased in [{lo}, {d}),
-- joined to every line and to both lookups, sellers active since {cut}.
WITH lines AS (
    SELECT o.order_id, o.purchased_at, i.seller_id, i.product_id, i.price, i.freight,
           s.state, p.category
    FROM shop_orders o
    LEFT JOIN order_items i ON o.order_id = i.order_id
    LEFT JOIN sellers s ON i.seller_id = s.seller_id
    LEFT JOIN products p ON i.product_id = p.product_id
    WHERE o.purchased_at >= TIMESTAMP '{lo} 00:00:00'
      AND o.purchased_at < TIMESTAMP '{d} 00:00:00'
      AND o.status = 'delivered'
), agg AS (
    SELECT seller_id,
           max(purchased_at) AS last_sale_at,
           CAST(sum(price) AS DOUBLE) AS revenue,
           count(DISTINCT order_id) AS order_count,
           count(product_id) AS item_count,
           count(DISTINCT product_id) AS product_count,
           CAST(sum(freight) AS DOUBLE) AS freight,
           count(DISTINCT month(purchased_at)) AS months
    FROM lines
    GROUP BY seller_id
    HAVING max(purchased_at) >= TIMESTAMP '{cut} 00:00:00'
)
SELECT seller_id, last_sale_at, revenue, order_count, item_count, product_count, freight,
       revenue / nullif(order_count, 0) AS revenue_per_order,
       item_count // nullif(order_count, 0) AS items_per_order,
       freight / nullif(product_count, 0) AS freight_per_product,
       freight / nullif(order_count, 0) AS freight_per_order,
       CAST(months AS DOUBLE) / 6 AS active_month_ratio
FROM agg
