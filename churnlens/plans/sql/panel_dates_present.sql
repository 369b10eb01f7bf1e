-- Reference dates of the panel with their row counts.
WITH panel AS ({panel})
SELECT ref_date, count(*) AS panel_rows FROM panel GROUP BY ref_date
