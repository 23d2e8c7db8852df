SELECT message_id, id, user_id, caption, create_time, like_count, comment_count, view_count,
       share_count, collected_at, {{_score}} AS engagement_score
FROM {{_messages}} WHERE route = 'video_data'
