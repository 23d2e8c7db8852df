SELECT DISTINCT ON (id) message_id, id, user_id, caption, create_time, like_count, comment_count,
       view_count, share_count, collected_at
FROM {{_messages}}
WHERE route = 'video_data' AND id IS NOT NULL AND id NOT IN (SELECT id FROM videos)
ORDER BY sent_at, message_id
