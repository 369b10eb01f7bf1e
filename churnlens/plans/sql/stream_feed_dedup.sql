-- One row per event with the status trimmed and lower-cased.
SELECT DISTINCT event_id, order_id, lower(trim(status)) AS status, event_at, ingested_at, source
FROM order_updates
