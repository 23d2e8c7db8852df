WITH calls AS (
    SELECT *, CASE WHEN error_text LIKE '%401%' OR error_text ILIKE '%unauthorized%' THEN 'auth'
                   WHEN error_text LIKE '%429%' OR error_text ILIKE '%too many requests%' THEN 'rate'
                   WHEN error_text LIKE '%503%' THEN 'outage'
                   WHEN error_text ILIKE '%timeout%' THEN 'timeout'
                   WHEN error_text IS NOT NULL THEN 'other' END AS class
    FROM {{_calls}}
)
SELECT date_trunc('hour', fetched_at) AS hour, step, count(*) AS call_count,
       count(*) FILTER (class = 'auth') AS auth_errors,
       count(*) FILTER (class = 'rate') AS rate_limit_errors,
       count(*) FILTER (class = 'outage') AS unavailable_errors,
       count(*) FILTER (class = 'timeout') AS timeout_errors,
       count(*) FILTER (class = 'other') AS other_errors,
       count(class) / count(*) AS error_rate
FROM calls GROUP BY 1, 2
