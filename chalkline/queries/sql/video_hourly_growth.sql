SELECT video_id, hour, date_diff('hour', lag(hour) OVER history, hour) AS hours_elapsed,
       view_count - lag(view_count) OVER history AS views_gained,
       like_count - lag(like_count) OVER history AS likes_gained,
       share_count - lag(share_count) OVER history AS shares_gained,
       views_gained / hours_elapsed AS views_per_hour
FROM {{video_metrics_hourly}}
WINDOW history AS (PARTITION BY video_id ORDER BY hour)
QUALIFY hours_elapsed IS NOT NULL
