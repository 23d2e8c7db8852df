SELECT subject_id, package_id, subject_name, count(*) AS order_count,
       count(DISTINCT course_id) AS subject_courses_count
FROM (SELECT package_id FROM course_orders)
JOIN {{build_package_courses}} USING (package_id)
JOIN courses USING (course_id)
JOIN subjects USING (subject_id)
GROUP BY ALL
