WITH first_runs AS (
    SELECT handle AS username, min(run_ts) AS collected_at
    FROM (
        SELECT *, unnest([TIMESTAMP '2024-02-01 00:00:00', TIMESTAMP '2024-02-01 00:30:00']) AS run_ts
        FROM {{_accounts}}
    )
    WHERE refreshed_at IS NULL OR refreshed_at <= run_ts - INTERVAL 1 HOUR
    GROUP BY handle
)
SELECT DISTINCT ON (id) id, user_id, caption, create_time, like_count, comment_count, view_count,
       share_count, collected_at
FROM {{flatten_video_payload}} JOIN first_runs USING (username) JOIN {{_owners}} USING (username)
WHERE id NOT IN (SELECT id FROM videos)
ORDER BY collected_at, fetched_at, call_id, pos
