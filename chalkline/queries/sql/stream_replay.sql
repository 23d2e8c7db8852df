SELECT unnest(['resumed', 'replayed']) AS run_name, * EXCLUDE (user_count)
FROM {{stream_materialized_rollup}}
