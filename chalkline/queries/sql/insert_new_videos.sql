FROM {{_videos}}
UNION ALL (
    SELECT DISTINCT ON (id) id, user_id, caption, create_time, like_count, comment_count, view_count,
           share_count, TIMESTAMP '2024-02-01'
    FROM {{flatten_video_payload}} LEFT JOIN {{_owners}} USING (username)
    WHERE id NOT IN (SELECT id FROM videos)
    ORDER BY fetched_at, call_id, pos
)
