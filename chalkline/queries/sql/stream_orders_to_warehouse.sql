WITH all_orders AS (
    SELECT order_date, course_name, subject_name, package_name, amount, false AS is_streamed
    FROM course_orders
    LEFT JOIN courses USING (course_id)
    LEFT JOIN subjects USING (subject_id)
    LEFT JOIN packages USING (package_id)
    UNION ALL
    SELECT order_date, course_name, subject_name, package_name, amount, true FROM {{orders_etl}}
)
SELECT strftime(order_date, '%Y-%m') AS month, course_name, subject_name, package_name,
       count(*) AS sales_count, count(*) FILTER (is_streamed) AS streamed_count,
       sum(amount)::DECIMAL(20, 2) AS total_revenue
FROM all_orders GROUP BY ALL
