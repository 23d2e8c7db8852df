SELECT date_trunc('hour', ts) AS window_start,
       count(*) FILTER (received_at BETWEEN ts AND ts + INTERVAL 1 HOUR) AS on_time_count,
       count(*) FILTER (received_at > ts + INTERVAL 1 HOUR) AS late_count,
       count(*) FILTER (received_at < ts) AS early_count,
       max(epoch_us(received_at) - epoch_us(ts)) AS max_delay_us
FROM {{_deliveries}} WHERE ts IS NOT NULL GROUP BY ALL
