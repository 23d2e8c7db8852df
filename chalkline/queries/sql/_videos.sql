SELECT * REPLACE (timezone('UTC', create_time) AS create_time, timezone('UTC', collected_at) AS collected_at)
FROM videos
