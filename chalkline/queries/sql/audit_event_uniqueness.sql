SELECT event_id, count(*) AS deliveries,
       count(DISTINCT (ts, user_id, event_type, course_id, amount, props)) AS versions,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM {{_deliveries}} GROUP BY event_id HAVING count(*) > 1
