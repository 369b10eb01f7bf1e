-- Largest gap between the cumulative shares of each feature's training and scored values.
WITH wide AS (
    SELECT 1 AS t, 0 AS s, p.* EXCLUDE (ref_date, future_orders, churned) FROM ({panel}) p WHERE seller_id IS NOT NULL
    UNION ALL
    SELECT 0 AS t, 1 AS s, q.* FROM ({snapshot}) q WHERE seller_id IS NOT NULL
), long AS (
    SELECT 'revenue' AS feature, t, s, round(CAST(revenue AS DOUBLE), 6) AS v FROM wide
    UNION ALL SELECT 'order_count' AS feature, t, s, round(CAST(order_count AS DOUBLE), 6) AS v FROM wide
    UNION ALL SELECT 'item_count' AS feature, t, s, round(CAST(item_count AS DOUBLE), 6) AS v FROM wide
    UNION ALL SELECT 'product_count' AS feature, t, s, round(CAST(product_count AS DOUBLE), 6) AS v FROM wide
    UNION ALL SELECT 'freight' AS feature, t, s, round(CAST(freight AS DOUBLE), 6) AS v FROM wide
    UNION ALL SELECT 'revenue_per_order' AS feature, t, s, round(CAST(revenue_per_order AS DOUBLE), 6) AS v FROM wide
    UNION ALL SELECT 'items_per_order' AS feature, t, s, round(CAST(items_per_order AS DOUBLE), 6) AS v FROM wide
    UNION ALL SELECT 'freight_per_product' AS feature, t, s, round(CAST(freight_per_product AS DOUBLE), 6) AS v FROM wide
    UNION ALL SELECT 'freight_per_order' AS feature, t, s, round(CAST(freight_per_order AS DOUBLE), 6) AS v FROM wide
    UNION ALL SELECT 'active_month_ratio' AS feature, t, s, round(CAST(active_month_ratio AS DOUBLE), 6) AS v FROM wide
), shares AS (
    SELECT feature,
           sum(t) OVER upto / nullif(sum(t) OVER whole, 0) AS train_share,
           sum(s) OVER upto / nullif(sum(s) OVER whole, 0) AS scored_share
    FROM long WHERE v IS NOT NULL
    WINDOW upto AS (PARTITION BY feature ORDER BY v RANGE UNBOUNDED PRECEDING), whole AS (PARTITION BY feature)
), gaps AS (
    SELECT feature, max(abs(train_share - scored_share)) AS distance FROM shares GROUP BY feature
), nulls AS (
    SELECT feature, CAST(sum(t) FILTER (v IS NULL) AS BIGINT) AS t, CAST(sum(s) FILTER (v IS NULL) AS BIGINT) AS s
    FROM long GROUP BY feature
)
SELECT n.feature, coalesce(n.t, 0) AS train_nulls, coalesce(n.s, 0) AS scored_nulls, g.distance
FROM nulls n LEFT JOIN gaps g ON g.feature = n.feature
