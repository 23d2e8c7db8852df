WITH ranked AS (
    SELECT strftime(order_date, '%Y-%m') AS month, course_id, count(*) AS sales_count,
           sum(amount)::DECIMAL(20, 2) AS total_revenue,
           row_number() OVER (PARTITION BY month ORDER BY sales_count DESC, total_revenue DESC, course_id) AS place
    FROM course_orders WHERE course_id IS NOT NULL GROUP BY 1, 2
)
SELECT month, course_name, subject_name, sales_count, total_revenue
FROM ranked JOIN courses USING (course_id) JOIN subjects USING (subject_id)
WHERE place <= 5 ORDER BY month DESC, place
