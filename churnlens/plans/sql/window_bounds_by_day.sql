-- Per purchase day: day minus six months, minus three months and plus three
-- months, keeping the day of the month and spilling overflow forward.
WITH days AS (
    SELECT DISTINCT CAST(purchased_at AS DATE) AS day FROM shop_orders WHERE purchased_at IS NOT NULL
)
SELECT day,
       CAST(date_trunc('month', day) + to_months(-6) + to_days(day(day) - 1) AS DATE) AS lookback_start,
       CAST(date_trunc('month', day) + to_months(-3) + to_days(day(day) - 1) AS DATE) AS active_from,
       CAST(date_trunc('month', day) + to_months(3) + to_days(day(day) - 1) AS DATE) AS label_end
FROM days
