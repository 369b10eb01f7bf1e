-- Panel rows, churned rows and churn rate per reference date and seller state.
WITH panel AS ({panel}),
states AS (SELECT seller_id, min(state) AS state FROM sellers GROUP BY seller_id)
SELECT p.ref_date, s.state, count(*) AS sellers, CAST(sum(p.churned) AS BIGINT) AS churned,
       CAST(sum(p.churned) AS DOUBLE) / count(*) AS churn_rate
FROM panel p
LEFT JOIN states s ON p.seller_id = s.seller_id
GROUP BY p.ref_date, s.state
