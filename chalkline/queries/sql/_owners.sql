-- The user that each handle returned last.
SELECT DISTINCT ON (username) username, id AS user_id
FROM {{flatten_user_payload}} ORDER BY fetched_at DESC, call_id DESC
