-- First five panel rows by ref_date, then seller_id with the null seller first.
WITH panel AS ({panel})
SELECT * FROM panel ORDER BY ref_date, seller_id NULLS FIRST LIMIT 5
