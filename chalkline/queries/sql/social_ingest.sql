WITH merged_users AS (
    SELECT DISTINCT ON (id) id AS user_id, username, follower_count
    FROM {{flatten_user_payload}}
    WHERE username IN (SELECT resolved_username FROM {{accounts_due}} WHERE is_due)
    ORDER BY fetched_at DESC, call_id DESC
)
FROM {{social_ingest_restart}} JOIN merged_users USING (user_id)
WHERE collected_at = TIMESTAMP '2024-02-01'
