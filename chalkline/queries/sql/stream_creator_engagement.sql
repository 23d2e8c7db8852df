SELECT user_id, collected_at::DATE AS collected_date, username, count(*) AS message_count,
       count(DISTINCT scored.id) AS video_count, avg(engagement_score) AS avg_score
FROM {{stream_engagement}} AS scored JOIN social_users ON social_users.id = user_id
WHERE collected_at IS NOT NULL GROUP BY ALL
