-- Accuracy at the 0.5 cut and rank-sum AUC (average ranks for ties) of the
-- stand-in score 1 - active_month_ratio * 6 / 7 against churned.
WITH panel AS ({panel}),
scored AS (
    SELECT 1 - active_month_ratio * 6 / 7 AS p, churned
    FROM panel WHERE seller_id IS NOT NULL
), ranked AS (
    SELECT p, churned,
           rank() OVER (ORDER BY p) + (count(*) OVER (PARTITION BY p) - 1) / 2.0 AS r
    FROM scored
), totals AS (
    SELECT count(*) AS pairs,
           sum(CASE WHEN (CASE WHEN p > 0.5 THEN 1 ELSE 0 END) = churned THEN 1 ELSE 0 END) AS correct,
           CAST(sum(churned) AS DOUBLE) AS pos,
           CAST(sum(1 - churned) AS DOUBLE) AS neg,
           sum(CASE WHEN churned = 1 THEN r END) AS pos_ranks
    FROM ranked
)
SELECT pairs,
       CAST(correct AS DOUBLE) / pairs AS accuracy,
       CASE WHEN pos > 0 AND neg > 0 THEN (pos_ranks - pos * (pos + 1) / 2) / (pos * neg) END AS auc
FROM totals
