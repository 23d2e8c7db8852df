SELECT * EXCLUDE (sent_at, msg_key) FROM {{_messages}}
