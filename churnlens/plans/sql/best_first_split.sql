-- The exact best root split: every threshold between consecutive distinct
-- values of every feature, by Gini decrease; ties to the first feature name
-- and the smallest threshold. A null ranks below every number.
WITH panel AS ({panel}),
tr AS (SELECT * FROM panel WHERE seller_id IS NOT NULL),
long AS (
    SELECT 'revenue' AS feature, CAST(revenue AS DOUBLE) AS value, churned FROM tr
    UNION ALL SELECT 'order_count', CAST(order_count AS DOUBLE), churned FROM tr
    UNION ALL SELECT 'item_count', CAST(item_count AS DOUBLE), churned FROM tr
    UNION ALL SELECT 'product_count', CAST(product_count AS DOUBLE), churned FROM tr
    UNION ALL SELECT 'freight', CAST(freight AS DOUBLE), churned FROM tr
    UNION ALL SELECT 'revenue_per_order', CAST(revenue_per_order AS DOUBLE), churned FROM tr
    UNION ALL SELECT 'items_per_order', CAST(items_per_order AS DOUBLE), churned FROM tr
    UNION ALL SELECT 'freight_per_product', CAST(freight_per_product AS DOUBLE), churned FROM tr
    UNION ALL SELECT 'freight_per_order', CAST(freight_per_order AS DOUBLE), churned FROM tr
    UNION ALL SELECT 'active_month_ratio', CAST(active_month_ratio AS DOUBLE), churned FROM tr
), pv AS (
    SELECT feature, coalesce(value, -1.7976931348623157e308) AS value,
           CAST(count(*) AS DOUBLE) AS n, CAST(sum(churned) AS DOUBLE) AS c
    FROM long GROUP BY ALL
), cum AS (
    SELECT feature, value,
           sum(n) OVER w AS nl, sum(c) OVER w AS cl,
           sum(n) OVER (PARTITION BY feature) AS nt, sum(c) OVER (PARTITION BY feature) AS ct,
           lead(value) OVER (PARTITION BY feature ORDER BY value) AS nxt
    FROM pv
    WINDOW w AS (PARTITION BY feature ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), cand AS (
    SELECT feature, (value + nxt) / 2.0 AS threshold,
           2.0 * (ct / nt) * (1.0 - ct / nt)
             - (nl / nt) * (2.0 * (cl / nl) * (1.0 - cl / nl))
             - ((nt - nl) / nt) * (2.0 * ((ct - cl) / (nt - nl)) * (1.0 - (ct - cl) / (nt - nl)))
             AS gini_decrease,
           CAST(nl AS BIGINT) AS left_rows, cl / nl AS left_share
    FROM cum WHERE nxt IS NOT NULL
)
SELECT * FROM cand ORDER BY gini_decrease DESC, feature, threshold LIMIT 1
