WITH after_view AS (
    SELECT *, bool_or(event_type = 'view') OVER (PARTITION BY event_date, user_id ORDER BY ts) AS viewed
    FROM {{_events}} WHERE user_id IS NOT NULL
),
after_click AS (
    SELECT *, bool_or(event_type = 'click') OVER (PARTITION BY event_date, user_id ORDER BY ts) AS clicked
    FROM after_view WHERE viewed
)
SELECT event_date, count(DISTINCT user_id) AS viewers,
       count(DISTINCT user_id) FILTER (clicked) AS clickers,
       count(DISTINCT user_id) FILTER (clicked AND event_type = 'purchase') AS buyers
FROM after_click GROUP BY event_date
