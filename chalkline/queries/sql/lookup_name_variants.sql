WITH entries(kind, entry_id, entry_name, scope, order_count) AS (
    SELECT 'subject', subject_id, subject_name, NULL,
           (SELECT count(*) FROM {{_named_orders}} AS sold WHERE sold.subject_id = subjects.subject_id)
    FROM subjects
    UNION ALL
    SELECT 'course', course_id, course_name, subject_id,
           (SELECT count(*) FROM course_orders AS sold WHERE sold.course_id = courses.course_id)
    FROM courses
    UNION ALL
    SELECT 'package', package_id, package_name, NULL,
           (SELECT count(*) FROM course_orders AS sold WHERE sold.package_id = packages.package_id)
    FROM packages
)
SELECT kind, entry_id, entry_name, plain_name, min(entry_id) OVER alike AS first_id, order_count
FROM (
    SELECT *, lower(trim(regexp_replace(entry_name, '[\pZ\t-\r\x85]+', ' ', 'g'))) AS plain_name
    FROM entries
)
WINDOW alike AS (PARTITION BY kind, plain_name, scope)
QUALIFY count(*) OVER alike > 1
