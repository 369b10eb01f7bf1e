-- Distinct events per day of event_at and normalised status.
WITH events AS (
    SELECT DISTINCT event_id, lower(trim(status)) AS status, event_at FROM order_updates
)
SELECT CAST(event_at AS DATE) AS day, status, count(*) AS changes
FROM events
GROUP BY 1, 2
