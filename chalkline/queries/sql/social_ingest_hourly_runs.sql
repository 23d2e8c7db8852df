WITH refreshed AS (
    SELECT DISTINCT date_trunc('hour', fetched_at) AS hour, username
    FROM {{flatten_user_payload}} WHERE username IN (SELECT handle FROM {{_accounts}})
),
added AS (
    SELECT id, min(hour) AS hour
    FROM {{flatten_video_payload}} JOIN refreshed USING (username)
    WHERE date_trunc('hour', fetched_at) = hour AND id NOT IN (SELECT id FROM videos)
    GROUP BY id
),
runs AS (SELECT DISTINCT date_trunc('hour', fetched_at) AS hour FROM {{_calls}})
SELECT hour + INTERVAL 1 HOUR AS run_ts,
       (SELECT count(*) FROM refreshed WHERE refreshed.hour = runs.hour) AS users_count,
       (SELECT count(*) FROM added WHERE added.hour = runs.hour) AS videos_count,
       (SELECT count(*) FROM videos) + (SELECT count(*) FROM added WHERE added.hour <= runs.hour) AS seen_total
FROM runs
