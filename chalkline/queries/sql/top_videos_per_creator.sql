SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY engagement_score DESC, id))::INTEGER AS video_rank,
       username, id, view_count, engagement_score
FROM {{video_engagement}} WHERE engagement_score IS NOT NULL QUALIFY video_rank <= 3
