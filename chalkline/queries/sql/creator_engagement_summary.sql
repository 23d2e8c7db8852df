SELECT social_users.id AS user_id, username, count(owned.id) AS video_count,
       coalesce(sum(like_count), 0)::BIGINT AS total_likes,
       coalesce(sum(comment_count), 0)::BIGINT AS total_comments,
       coalesce(sum(view_count), 0)::BIGINT AS total_views,
       coalesce(sum(share_count), 0)::BIGINT AS total_shares,
       if(total_views > 0, (2 * total_likes + 3 * total_comments + 5 * total_shares) / total_views, 0) AS engagement_score,
       max(create_time) AS last_posted_at
FROM social_users LEFT JOIN {{_videos}} AS owned ON social_users.id = owned.user_id
GROUP BY social_users.id, username
