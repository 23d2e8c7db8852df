WITH latest AS (
    SELECT DISTINCT ON (id) * FROM {{flatten_user_payload}} ORDER BY fetched_at DESC, call_id DESC
)
SELECT * FROM {{_users}} ANTI JOIN latest USING (id)
UNION ALL
SELECT id, latest.username, nickname, signature, latest.follower_count, latest.following_count,
       if(old.username IS NULL, TIMESTAMP '2024-02-01', created_at),
       if((latest.username, nickname, signature, latest.follower_count, latest.following_count)
          IS DISTINCT FROM (old.username, display_name, bio, old.follower_count, old.following_count),
          TIMESTAMP '2024-02-01', updated_at)
FROM latest LEFT JOIN {{_users}} AS old USING (id)
