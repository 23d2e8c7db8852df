SELECT DISTINCT ON (video_id, hour) id AS video_id, date_trunc('hour', fetched_at) AS hour,
       like_count, comment_count, view_count, share_count, fetched_at AS collected_at
FROM {{flatten_video_payload}} ORDER BY fetched_at DESC, call_id DESC, pos
