SELECT polled.username, handle AS resolved_username, max(fetched_at) AS last_call_at,
       max(fetched_at) FILTER (user_info.profile.id IS NOT NULL) AS last_profile_at,
       CASE WHEN last_profile_at > TIMESTAMP '2024-01-31 23:00:00' THEN 'fresh'
            WHEN last_profile_at IS NOT NULL THEN 'stale'
            WHEN last_call_at IS NOT NULL THEN 'never_answered' ELSE 'never_polled' END AS status
FROM {{_accounts}} AS polled
LEFT JOIN {{_calls}} AS calls ON calls.username = handle AND fetched_at <= TIMESTAMP '2024-02-01'
GROUP BY 1, 2
