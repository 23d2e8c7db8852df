SELECT course_name, subject_name, count(*) AS sales_count, sum(amount)::DECIMAL(20, 2) AS total_revenue
FROM {{_named_orders}} WHERE month = '2023-01'
GROUP BY course_id, course_name, subject_name
ORDER BY sales_count DESC, total_revenue DESC, course_id LIMIT 5
