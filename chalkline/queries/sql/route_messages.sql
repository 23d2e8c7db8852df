SELECT message_id, msg_key, route FROM {{_messages}}
