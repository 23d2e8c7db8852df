SELECT id, date_trunc('hour', collected_at) AS window_start, count(*) AS message_count,
       avg(engagement_score) AS avg_score, max(view_count) AS peak_views
FROM {{stream_engagement}} WHERE id IS NOT NULL AND collected_at IS NOT NULL GROUP BY ALL
