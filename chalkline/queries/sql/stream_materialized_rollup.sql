SELECT event_date, event_type, count(*) AS event_count, count(DISTINCT user_id) AS user_count,
       coalesce(sum(amount), 0)::DECIMAL(20, 2) AS total_amount
FROM {{_events}} GROUP BY ALL
