-- New subjects, courses and packages are numbered by name, and new orders in the table's own order.
WITH sheet AS (SELECT * FROM {{_export_rows}} WHERE names_fit),
listed AS (SELECT DISTINCT course_name, unnest(subject_list) AS subject_name FROM sheet),
subject_order AS (
    SELECT subject_name, subject_id, row_number() OVER (ORDER BY subject_id, subject_name) AS subject_place
    FROM (SELECT DISTINCT subject_name FROM listed) LEFT JOIN subjects USING (subject_name)
),
course_order AS (
    SELECT course_name, subject_name,
           row_number() OVER (ORDER BY course_id, course_name, subject_place) AS course_place
    FROM listed JOIN subject_order USING (subject_name) LEFT JOIN courses USING (course_name, subject_id)
    WHERE course_name IS NOT NULL
)
SELECT (SELECT coalesce(max(order_id), 0) FROM course_orders) + row_number() OVER (
           ORDER BY date_trunc('month', day), course_place NULLS FIRST, day,
                    duration IS NOT NULL, package_id, duration, amount_decimal
       ) AS order_id,
       1000::BIGINT AS user_id, course_order.course_name, subject_name, duration AS package_name,
       day AS order_date, amount_decimal AS amount, 'completed' AS payment_status
FROM sheet
LEFT JOIN course_order ON course_order.course_name = sheet.course_name AND subject_name = subject_list[1]
LEFT JOIN packages ON package_name = duration
WHERE is_accepted
