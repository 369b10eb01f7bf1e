-- Rows, churned rows and churn rate per ref_date, plus the whole panel under a null ref_date.
WITH panel AS ({panel})
SELECT ref_date, count(*) AS sellers, CAST(sum(churned) AS BIGINT) AS churned,
       CAST(sum(churned) AS DOUBLE) / count(*) AS churn_rate
FROM panel
GROUP BY ROLLUP (ref_date)
