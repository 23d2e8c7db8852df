SELECT DISTINCT ON (id) id, message_id, collected_at, like_count, comment_count, view_count,
       share_count, engagement_score
FROM {{stream_engagement}} WHERE id IS NOT NULL AND collected_at IS NOT NULL
ORDER BY collected_at DESC, message_id DESC
