-- Revenue of churned sellers against all active revenue per ref_date.
WITH panel AS ({panel})
SELECT ref_date,
       sum(revenue) AS active_revenue,
       sum(CASE WHEN churned = 1 THEN revenue END) AS churned_revenue,
       CASE WHEN sum(revenue) <> 0 THEN sum(CASE WHEN churned = 1 THEN revenue END) / sum(revenue) END
           AS churned_share
FROM panel
GROUP BY ref_date
