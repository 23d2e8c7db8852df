SELECT time_bucket(INTERVAL 15 MINUTE, ts) - to_minutes(minutes_back) AS window_start,
       window_start + INTERVAL 1 HOUR AS window_end, event_type, count(*) AS event_count,
       coalesce(sum(amount), 0)::DECIMAL(20, 2) AS total_amount
FROM (SELECT *, unnest([0, 15, 30, 45]) AS minutes_back FROM {{_events}})
GROUP BY window_start, event_type
