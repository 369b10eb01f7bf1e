-- Of the sellers active at each date, those without an order for 1 to {longest} months after it,
-- and how many of them sold again later.
WITH cal AS (
    SELECT CAST(g AS DATE) AS ref_date
    FROM generate_series(DATE '{start}', DATE '{end}', INTERVAL 1 MONTH) t(g)
), sales AS (
    SELECT i.seller_id, o.purchased_at, o.status
    FROM shop_orders o JOIN order_items i ON i.order_id = o.order_id
    WHERE i.seller_id IS NOT NULL
), active AS (
    SELECT DISTINCT c.ref_date, s.seller_id
    FROM cal c JOIN sales s
      ON s.purchased_at >= c.ref_date - INTERVAL 3 MONTH AND s.purchased_at < c.ref_date
    WHERE s.status = 'delivered'
), checks AS (
    SELECT a.ref_date, a.seller_id, m.months, a.ref_date + to_months(m.months) AS silence_end
    FROM active a, (SELECT CAST(unnest(range(1, {longest} + 1)) AS INTEGER) AS months) m
    WHERE a.ref_date + to_months(m.months) <= (SELECT max(purchased_at) FROM shop_orders)
), seen AS (
    SELECT c.ref_date, c.months, c.seller_id,
           count(s.seller_id) FILTER (s.purchased_at < c.silence_end) AS during,
           count(s.seller_id) FILTER (s.purchased_at >= c.silence_end) AS later
    FROM checks c LEFT JOIN sales s ON s.seller_id = c.seller_id AND s.purchased_at >= c.ref_date
    GROUP BY ALL
)
SELECT ref_date, months, count(*) AS active, count(*) FILTER (during = 0) AS silent,
       count(*) FILTER (during = 0 AND later > 0) AS returned
FROM seen
GROUP BY ref_date, months
