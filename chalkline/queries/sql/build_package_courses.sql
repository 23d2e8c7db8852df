SELECT DISTINCT package_id, course_id
FROM course_orders WHERE package_id IS NOT NULL AND course_id IS NOT NULL
