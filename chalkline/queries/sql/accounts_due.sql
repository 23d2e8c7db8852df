SELECT username, handle AS resolved_username,
       refreshed_at IS NULL OR refreshed_at <= TIMESTAMP '2024-01-31 23:00:00' AS is_due
FROM {{_accounts}}
