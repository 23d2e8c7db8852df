-- The unique events that have a time.
SELECT *, ts::DATE AS event_date FROM {{stream_dedup_events}} WHERE ts IS NOT NULL
