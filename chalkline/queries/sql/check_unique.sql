WITH users AS (
    SELECT id, username, true AS is_stored FROM social_users
    UNION ALL SELECT id, username, false FROM {{flatten_user_payload}}
),
all_videos AS (
    SELECT id, true AS is_stored FROM videos UNION ALL SELECT id, false FROM {{flatten_video_payload}}
),
counts(key_name, key_value, occurrences, is_stored) AS (
    SELECT 'social_users.id', id, count(*), bool_or(is_stored) FROM users GROUP BY id
    UNION ALL
    SELECT 'social_users.username', username, count(DISTINCT id), bool_or(is_stored) FROM users GROUP BY username
    UNION ALL
    SELECT 'videos.id', id, count(*), bool_or(is_stored) FROM all_videos GROUP BY id
)
FROM counts WHERE occurrences > 1
