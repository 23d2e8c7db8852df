WITH candidates AS (
    SELECT DISTINCT ON (id) * FROM {{flatten_user_payload}}
    WHERE username IN (SELECT resolved_username FROM {{accounts_due}} WHERE is_due)
    ORDER BY fetched_at DESC, call_id DESC
),
checked_users AS (
    SELECT candidates.id, list_filter([
        if(length(candidates.id) > 255, 'id_too_long', NULL),
        if(length(username) > 255, 'username_too_long', NULL),
        if(length(nickname) > 255, 'display_name_too_long', NULL),
        if(candidates.id <> coalesce(
            social_users.id,
            first_value(candidates.id) OVER (PARTITION BY username ORDER BY fetched_at DESC, call_id DESC)
        ), 'username_taken', NULL)
    ], lambda reason: reason IS NOT NULL) AS reasons
    FROM candidates LEFT JOIN social_users USING (username)
),
merged AS (SELECT id FROM social_users UNION SELECT id FROM checked_users WHERE reasons = []),
checked_videos AS (
    SELECT id, list_filter([
        if(length(id) > 255, 'id_too_long', NULL),
        if(user_id NOT IN (FROM merged), 'unknown_owner', NULL)
    ], lambda reason: reason IS NOT NULL) AS reasons
    FROM {{social_ingest}}
)
SELECT 'social_users' AS table_name, id, reasons, id IN (FROM merged) AS is_stored FROM checked_users
UNION ALL
SELECT 'videos', id, reasons, reasons = [] FROM checked_videos
