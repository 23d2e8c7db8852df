WITH daily AS (
    SELECT DISTINCT ON (user_id, fetched_date) id AS user_id, fetched_at::DATE AS fetched_date,
           username, follower_count
    FROM {{flatten_user_payload}} WHERE follower_count IS NOT NULL
    ORDER BY fetched_at DESC, call_id DESC
)
SELECT *, lag(fetched_date) OVER history AS previous_date,
       follower_count - lag(follower_count) OVER history AS follower_change
FROM daily WINDOW history AS (PARTITION BY user_id ORDER BY fetched_date)
