WITH compared AS (
    SELECT username, refreshed_at AS earlier,
           (SELECT max(fetched_at) FROM {{flatten_user_payload}} AS fetches WHERE fetches.username = handle) AS fetched
    FROM {{_accounts}}
)
SELECT username, greatest(earlier, fetched) AS refreshed_at, refreshed_at IS DISTINCT FROM earlier AS advanced
FROM compared
