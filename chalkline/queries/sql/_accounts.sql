SELECT username, timezone('UTC', refreshed_at) AS refreshed_at,
       coalesce(nullif(split_part(split_part(split_part(url, '@', 2), '?', 1), '/', 1), ''), username) AS handle
FROM accounts
