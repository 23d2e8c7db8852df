WITH timed AS (
    SELECT date_trunc('hour', least(ts, received_at)) AS window_start, event_type, amount,
           received_at < window_start + INTERVAL 2 HOUR AS in_time
    FROM {{_deliveries}} WHERE ts IS NOT NULL
)
SELECT window_start, event_type, count(*) FILTER (in_time) AS event_count,
       coalesce(sum(amount) FILTER (in_time), 0)::DECIMAL(20, 2) AS total_amount,
       count(*) FILTER (NOT in_time) AS dropped_count
FROM timed WHERE window_start + INTERVAL 2 HOUR <= (SELECT max(window_start) FROM timed)
GROUP BY ALL
