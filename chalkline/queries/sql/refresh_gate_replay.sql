WITH RECURSIVE fetches AS (
    SELECT call_id, username, fetched_at,
           row_number() OVER (PARTITION BY username ORDER BY fetched_at, call_id) AS turn
    FROM {{flatten_user_payload}}
),
walk AS (
    SELECT *, true AS accepted, fetched_at AS refreshed_at FROM fetches WHERE turn = 1
    UNION ALL
    SELECT fetches.*, fetches.fetched_at >= walk.refreshed_at + INTERVAL 1 HOUR AS is_cool,
           if(is_cool, fetches.fetched_at, walk.refreshed_at)
    FROM walk JOIN fetches ON fetches.username = walk.username AND fetches.turn = walk.turn + 1
)
SELECT * EXCLUDE (turn) FROM walk
