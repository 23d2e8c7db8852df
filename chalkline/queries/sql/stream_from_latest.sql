SELECT message_id, timezone('UTC', sent_at) AS sent_at, msg_key, msg_value
FROM topic_messages WHERE sent_at >= TIMESTAMPTZ '2024-01-26 00:00:00+00'
