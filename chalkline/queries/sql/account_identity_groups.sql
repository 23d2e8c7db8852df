WITH RECURSIVE held AS (
    SELECT id, username FROM (
        SELECT id, username FROM social_users UNION SELECT id, username FROM {{flatten_user_payload}}
    )
),
reach(user_id, other) AS (
    SELECT id, id FROM held
    UNION
    SELECT user_id, next.id
    FROM reach JOIN held ON held.id = other JOIN held AS next USING (username)
)
SELECT user_id, min(other) AS group_id, count(DISTINCT other) AS id_count,
       count(DISTINCT username) AS username_count
FROM reach JOIN held ON held.id = other GROUP BY user_id
