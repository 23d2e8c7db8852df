WITH calls AS (
    SELECT *, if(error_text IS NULL AND isfinite(duration_s), duration_s, NULL) AS timed,
           date_trunc('hour', fetched_at) = date_trunc('hour', max(fetched_at) OVER (PARTITION BY step)) AS is_latest,
           (user_info.profile.id IS NOT NULL)::INTEGER + coalesce(len(video_page[1:20]), 0) AS volume
    FROM {{_calls}}
),
steps AS (
    SELECT step, count(*) AS call_count, count(error_text) AS error_count,
           coalesce(sum(timed), 0) AS duration_sum, list(timed) AS durations,
           arg_max(progress, (fetched_at, call_id)) AS latest_progress,
           (sum(volume) FILTER (is_latest))::BIGINT AS latest_volume
    FROM calls GROUP BY step
)
SELECT step, call_count, error_count, duration_sum,
       list_transform(
           [0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1, 2.5, 5, 7.5, 10, 'inf'::DOUBLE],
           lambda bound: len(list_filter(durations, lambda seconds: seconds <= bound))
       ) AS bucket_counts,
       latest_progress, latest_volume
FROM steps
