WITH marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE AS is_start
    FROM {{_events}} WHERE user_id IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (is_start) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM marked
)
SELECT user_id, min(ts) AS session_start, max(ts) AS last_event_at, count(*) AS event_count,
       count(*) FILTER (event_type = 'purchase') AS purchase_count,
       coalesce(sum(amount) FILTER (event_type = 'purchase'), 0)::DECIMAL(20, 2) AS revenue
FROM numbered GROUP BY user_id, visit
