-- Every API call once.
SELECT DISTINCT ON (call_id) * REPLACE (timezone('UTC', fetched_at) AS fetched_at) FROM api_calls
