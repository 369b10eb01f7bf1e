-- Feature snapshots of the first-of-month dates {start} .. {end}, stamped with ref_date.
WITH cal AS (
    SELECT CAST(g AS DATE) AS ref_date
    FROM generate_series(DATE '{start}', DATE '{end}', INTERVAL 1 MONTH) t(g)
), lines AS (
    SELECT c.ref_date, o.order_id, o.purchased_at, i.seller_id, i.product_id, i.price, i.freight,
           s.state, p.category
    FROM cal c
    JOIN shop_orders o
      ON o.purchased_at >= c.ref_date - INTERVAL 6 MONTH AND o.purchased_at < c.ref_date
    LEFT JOIN order_items i ON o.order_id = i.order_id
    LEFT JOIN sellers s ON i.seller_id = s.seller_id
    LEFT JOIN products p ON i.product_id = p.product_id
    WHERE o.status = 'delivered'
), agg AS (
    SELECT ref_date, seller_id,
           max(purchased_at) AS last_sale_at,
           CAST(sum(price) AS DOUBLE) AS revenue,
           count(DISTINCT order_id) AS order_count,
           count(product_id) AS item_count,
           count(DISTINCT product_id) AS product_count,
           CAST(sum(freight) AS DOUBLE) AS freight,
           count(DISTINCT month(purchased_at)) AS months
    FROM lines
    GROUP BY ref_date, seller_id
    HAVING max(purchased_at) >= ref_date - INTERVAL 3 MONTH
)
SELECT ref_date, seller_id, last_sale_at, revenue, order_count, item_count, product_count, freight,
       revenue / nullif(order_count, 0) AS revenue_per_order,
       item_count // nullif(order_count, 0) AS items_per_order,
       freight / nullif(product_count, 0) AS freight_per_product,
       freight / nullif(order_count, 0) AS freight_per_order,
       CAST(months AS DOUBLE) / 6 AS active_month_ratio
FROM agg
