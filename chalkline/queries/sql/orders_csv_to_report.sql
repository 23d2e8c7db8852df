SELECT strftime(day, '%Y-%m') AS month, course_name, subject_list[1] AS subject_name,
       count(*) AS sales_count, sum(amount_decimal)::DECIMAL(20, 2) AS total_revenue
FROM {{_export_rows}}
WHERE is_accepted AND course_name IS NOT NULL AND subject_list <> []
GROUP BY 1, 2, 3
QUALIFY row_number() OVER (
    PARTITION BY month ORDER BY sales_count DESC, total_revenue DESC, course_name, subject_name
) <= 5
