SELECT call_id, username, fetched_at, unnest(user_info.profile), unnest(user_info.stats)
FROM {{_calls}} WHERE user_info.profile.id IS NOT NULL
