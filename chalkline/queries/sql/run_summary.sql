SELECT TIMESTAMP '2024-02-01' AS run_ts, count(DISTINCT resolved_username) AS users_count,
       (SELECT count(*) FROM {{social_ingest}}) AS videos_count,
       (SELECT count(*) FROM (SELECT id FROM videos UNION SELECT id FROM {{social_ingest}})) AS seen_total
FROM {{accounts_due}} WHERE is_due AND resolved_username IN (SELECT username FROM {{_owners}})
