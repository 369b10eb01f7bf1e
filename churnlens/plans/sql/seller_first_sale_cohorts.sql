-- Sellers by month of first delivered sale, active in each month after it.
WITH act AS (
    SELECT DISTINCT i.seller_id, CAST(date_trunc('month', o.purchased_at) AS DATE) AS month
    FROM shop_orders o
    JOIN order_items i ON o.order_id = i.order_id
    WHERE o.status = 'delivered' AND i.seller_id IS NOT NULL
), first AS (
    SELECT seller_id, min(month) AS cohort FROM act GROUP BY seller_id
), grid AS (
    SELECT cohort,
           unnest(generate_series(0, date_diff('month', cohort, (SELECT max(month) FROM act)))) AS months_after
    FROM (SELECT DISTINCT cohort FROM first)
), counts AS (
    SELECT f.cohort, date_diff('month', f.cohort, a.month) AS months_after, count(*) AS sellers
    FROM act a JOIN first f ON a.seller_id = f.seller_id
    GROUP BY 1, 2
)
SELECT g.cohort, CAST(g.months_after AS INTEGER) AS months_after, coalesce(c.sellers, 0) AS sellers
FROM grid g
LEFT JOIN counts c ON g.cohort = c.cohort AND g.months_after = c.months_after
