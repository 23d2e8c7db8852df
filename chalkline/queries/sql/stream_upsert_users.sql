WITH history AS (
    SELECT id, {'username': username, 'display_name': display_name, 'bio': bio,
                'follower_count': follower_count, 'following_count': following_count} AS version,
           row_number() OVER (PARTITION BY id ORDER BY sent_at NULLS FIRST, message_id) AS turn,
           coalesce(sent_at, created_at) AS created_at, coalesce(sent_at, updated_at) AS updated_at
    FROM (
        FROM {{_users}}
        UNION ALL BY NAME
        FROM {{_messages}} WHERE route = 'user_data' AND id IS NOT NULL AND username IS NOT NULL
    )
),
changes AS (
    FROM history QUALIFY version IS DISTINCT FROM lag(version) OVER (PARTITION BY id ORDER BY turn)
)
SELECT id, unnest(last(version ORDER BY turn)), first(created_at ORDER BY turn) AS created_at,
       last(updated_at ORDER BY turn) AS updated_at
FROM changes GROUP BY id
