SELECT call_id, pos::INTEGER AS pos, username, fetched_at, item.id AS id,
       coalesce(item.description, '') AS caption,
       make_timestamp(if(regexp_full_match(item.create_time, '\d{1,10}'), item.create_time, '0')::BIGINT * 1000000) AS create_time,
       coalesce(item.stats.digg_count, 0) AS like_count,
       coalesce(item.stats.comment_count, 0) AS comment_count,
       coalesce(item.stats.play_count, 0) AS view_count,
       coalesce(item.stats.share_count, 0) AS share_count
FROM (SELECT *, unnest(video_page) AS item, generate_subscripts(video_page, 1) AS pos FROM {{_calls}})
WHERE pos <= 20 AND item.id IS NOT NULL
