SELECT id, id NOT IN (SELECT id FROM videos) AS is_new
FROM (SELECT id FROM videos UNION SELECT id FROM {{flatten_video_payload}})
