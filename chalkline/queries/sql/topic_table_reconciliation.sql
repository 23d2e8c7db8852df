WITH published AS (
    SELECT id, count(*) AS messages, max(view_count) AS peak_views
    FROM {{stream_engagement}} WHERE id IS NOT NULL GROUP BY id
)
SELECT id, CASE WHEN videos.id IS NULL THEN 'topic_only' WHEN messages IS NULL THEN 'table_only' ELSE 'both' END AS status,
       coalesce(messages, 0) AS message_count, peak_views - view_count AS view_gap
FROM published FULL JOIN videos USING (id)
