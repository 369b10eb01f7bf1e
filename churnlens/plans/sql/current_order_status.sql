-- Latest status per order in the feed (latest event_at, then ingested_at, then
-- event_id), trimmed and lower-cased, with the number of distinct events.
WITH events AS (SELECT DISTINCT * FROM order_updates),
ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY order_id ORDER BY event_at DESC, ingested_at DESC, event_id DESC) AS rn,
           count(*) OVER (PARTITION BY order_id) AS events
    FROM events
)
SELECT order_id, lower(trim(status)) AS status, event_at AS status_at, events
FROM ranked
WHERE rn = 1
