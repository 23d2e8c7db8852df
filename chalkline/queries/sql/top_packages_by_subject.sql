SELECT subject_name, package_name, order_count, subject_courses_count
FROM (
    SELECT *, row_number() OVER (PARTITION BY subject_id ORDER BY order_count DESC, package_id) AS place
    FROM {{package_subject_counts}}
) JOIN packages USING (package_id)
WHERE place <= 3 ORDER BY subject_name, place
