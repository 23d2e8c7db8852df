SELECT owned.id, user_id, username, caption, create_time, like_count, comment_count, view_count,
       share_count, if(view_count > 0, {{_score}}, 0) AS engagement_score
FROM {{_videos}} AS owned JOIN social_users ON social_users.id = user_id
