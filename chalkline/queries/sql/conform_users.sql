SELECT DISTINCT ON (id) id, username, nickname AS display_name, signature AS bio, follower_count,
       following_count
FROM {{flatten_user_payload}} ORDER BY fetched_at DESC, call_id DESC
