SELECT date_trunc('hour', ts) AS window_start, event_type, event_date, count(*) AS event_count,
       coalesce(sum(amount), 0)::DECIMAL(20, 2) AS total_amount
FROM {{_events}} GROUP BY ALL
