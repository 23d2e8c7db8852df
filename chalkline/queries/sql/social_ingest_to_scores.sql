SELECT * EXCLUDE (username, follower_count), {{_score}} AS engagement_score FROM {{social_ingest}}
