SELECT month, course_name, subject_name, count(*) AS sales_count,
       sum(amount)::DECIMAL(20, 2) AS total_revenue, count(*) FILTER (is_new) AS new_sales
FROM (
    SELECT month, course_name, subject_name, amount, false AS is_new FROM {{_named_orders}}
    UNION ALL
    SELECT strftime(day, '%Y-%m'), course_name, subject_list[1], amount_decimal, true
    FROM {{_raw_rows}} WHERE is_accepted AND course_name IS NOT NULL AND subject_list <> []
)
GROUP BY ALL
