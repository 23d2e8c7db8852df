SELECT call_id, username, step, fetched_at, user_info, video_page FROM {{_calls}}
