SELECT * REPLACE (timezone('UTC', ts) AS ts, timezone('UTC', received_at) AS received_at)
FROM site_events
