WITH gains AS (
    SELECT collected_at::DATE AS collected_date, id,
           last(view_count ORDER BY collected_at, message_id) AS last_views,
           last_views - first(view_count ORDER BY collected_at, message_id) AS view_gain
    FROM {{stream_engagement}}
    WHERE id IS NOT NULL AND collected_at IS NOT NULL AND view_count > 0 GROUP BY 1, 2
)
SELECT collected_date,
       (row_number() OVER (PARTITION BY collected_date ORDER BY view_gain DESC, id))::INTEGER AS trend_rank,
       id, view_gain, last_views
FROM gains QUALIFY trend_rank <= 10
