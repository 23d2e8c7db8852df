SELECT horizon_s, (SELECT count(DISTINCT event_id) FROM site_events) AS event_count,
       (SELECT count(DISTINCT event_id)
        FROM {{stream_dedup_events}} AS first JOIN {{_deliveries}} AS again USING (event_id)
        WHERE again.received_at >= first.received_at + to_seconds(horizon_s)) AS events_at_risk
FROM (SELECT unnest([900, 3600, 21600, 86400, 259200])::BIGINT AS horizon_s)
