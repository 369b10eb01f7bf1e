-- Sale lines of known sellers by seller state and product category.
WITH lines AS ({lines})
SELECT state, category, count(*) AS lines, CAST(sum(price) AS DOUBLE) AS revenue,
       count(DISTINCT seller_id) AS sellers
FROM lines
WHERE seller_id IS NOT NULL
GROUP BY state, category
