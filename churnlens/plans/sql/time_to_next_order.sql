-- Active sellers at each date until their next order, by whole days: those at risk, those that sold
-- on the day, and the running share still silent. Without a next order a case stays open to the last purchase.
WITH cal AS (
    SELECT CAST(g AS DATE) AS ref_date
    FROM generate_series(DATE '{start}', DATE '{end}', INTERVAL 1 MONTH) t(g)
    WHERE g <= (SELECT max(purchased_at) FROM shop_orders)
), sales AS (
    SELECT i.seller_id, o.purchased_at, o.status
    FROM shop_orders o JOIN order_items i USING (order_id)
    WHERE i.seller_id IS NOT NULL
), active AS (
    SELECT DISTINCT c.ref_date, s.seller_id
    FROM cal c JOIN sales s ON s.purchased_at >= c.ref_date - INTERVAL 3 MONTH AND s.purchased_at < c.ref_date
    WHERE s.status = 'delivered'
), nexts AS (
    SELECT a.ref_date, a.seller_id, min(s.purchased_at) AS next_sale
    FROM active a LEFT JOIN sales s ON s.seller_id = a.seller_id AND s.purchased_at >= a.ref_date
    GROUP BY ALL
), cases AS (
    SELECT next_sale, date_diff('day', ref_date, CAST(
        coalesce(next_sale, (SELECT max(purchased_at) FROM shop_orders)) AS DATE)) AS day
    FROM nexts
), days AS (
    SELECT day, count(next_sale) AS sold FROM cases GROUP BY day HAVING count(next_sale) > 0
), risks AS (
    SELECT d.day, (SELECT count(*) FROM cases c WHERE c.day >= d.day) AS at_risk, d.sold FROM days d
)
SELECT day, at_risk, sold, product(1.0 - sold::DOUBLE / at_risk) OVER (ORDER BY day) AS still_silent
FROM risks
