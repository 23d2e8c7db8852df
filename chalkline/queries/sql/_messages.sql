-- Every message with its route and the fields of its data object.
WITH objects AS (
    SELECT *, if(json_type(try_cast(msg_value AS JSON)) = 'OBJECT', msg_value, NULL)::JSON AS body
    FROM topic_messages
),
fields AS (
    SELECT *, body -> 'data' AS data,
           list_transform(
               json_extract(data, ['like_count', 'comment_count', 'view_count', 'share_count',
                                   'follower_count', 'following_count']),
               lambda n: if(json_type(n) IN ('BIGINT', 'UBIGINT'), try_cast(n AS BIGINT), NULL)
           ) AS counts,
           list_transform(
               json_extract(data, ['create_time', 'collected_at']),
               lambda t: CASE WHEN json_type(t) = 'VARCHAR' THEN timezone('UTC', try_cast(t ->> '$' AS TIMESTAMPTZ))
                              WHEN json_type(t) IN ('BIGINT', 'UBIGINT') THEN make_timestamp(t::BIGINT * 1000000) END
           ) AS times
    FROM objects
)
SELECT message_id, timezone('UTC', sent_at) AS sent_at, msg_key,
       CASE WHEN body IS NULL THEN 'malformed'
            WHEN (body ->> 'type') IN ('video_data', 'user_data') THEN body ->> 'type' ELSE 'other' END AS route,
       data ->> 'id' AS id, data ->> 'user_id' AS user_id, data ->> 'caption' AS caption,
       times[1] AS create_time, counts[1] AS like_count, counts[2] AS comment_count,
       counts[3] AS view_count, counts[4] AS share_count, times[2] AS collected_at,
       data ->> 'username' AS username, data ->> 'display_name' AS display_name, data ->> 'bio' AS bio,
       counts[5] AS follower_count, counts[6] AS following_count
FROM fields
