-- Labelled monthly panel for the first-of-month dates {start} .. {end}: the
-- feature snapshot of each date plus its distinct orders of any status in the
-- next three months. {{orders}} names the orders read for features, {{sold}} says which count.
WITH cal AS (
    SELECT CAST(g AS DATE) AS ref_date
    FROM generate_series(DATE '{start}', DATE '{end}', INTERVAL 1 MONTH) t(g)
), lines AS (
    SELECT c.ref_date, o.order_id, o.purchased_at, i.seller_id, i.product_id, i.price, i.freight,
           s.state, p.category
    FROM cal c
    JOIN {orders} o
      ON o.purchased_at >= c.ref_date - INTERVAL 6 MONTH AND o.purchased_at < c.ref_date
    LEFT JOIN order_items i ON o.order_id = i.order_id
    LEFT JOIN sellers s ON i.seller_id = s.seller_id
    LEFT JOIN products p ON i.product_id = p.product_id
    WHERE {sold}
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
), future AS (
    SELECT c.ref_date, i.seller_id, count(DISTINCT o.order_id) AS n
    FROM cal c
    JOIN shop_orders o
      ON o.purchased_at >= c.ref_date AND o.purchased_at < c.ref_date + INTERVAL 3 MONTH
    LEFT JOIN order_items i ON o.order_id = i.order_id
    GROUP BY c.ref_date, i.seller_id
)
SELECT a.ref_date, a.seller_id, a.last_sale_at, a.revenue, a.order_count, a.item_count,
       a.product_count, a.freight,
       a.revenue / nullif(a.order_count, 0) AS revenue_per_order,
       a.item_count // nullif(a.order_count, 0) AS items_per_order,
       a.freight / nullif(a.product_count, 0) AS freight_per_product,
       a.freight / nullif(a.order_count, 0) AS freight_per_order,
       CAST(a.months AS DOUBLE) / 6 AS active_month_ratio,
       coalesce(f.n, 0) AS future_orders,
       CAST(CASE WHEN coalesce(f.n, 0) = 0 THEN 1 ELSE 0 END AS INTEGER) AS churned
FROM agg a
LEFT JOIN future f ON a.ref_date = f.ref_date AND a.seller_id = f.seller_id
