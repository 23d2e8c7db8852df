WITH sheet AS (SELECT * FROM {{_export_rows}} WHERE names_fit),
listed AS (SELECT course_name, unnest(subject_list) AS subject_name FROM sheet),
growth(table_name, stored_rows, added, loads_that_add) AS (
    SELECT 'subjects', (SELECT count(*) FROM subjects), count(*), 1
    FROM (SELECT subject_name FROM listed EXCEPT SELECT subject_name FROM subjects)
    UNION ALL
    SELECT 'courses', (SELECT count(*) FROM courses), count(course_name), 1
    FROM (FROM listed EXCEPT SELECT course_name, subject_name FROM courses JOIN subjects USING (subject_id))
    UNION ALL
    SELECT 'packages', (SELECT count(*) FROM packages), count(duration), 1
    FROM (SELECT duration FROM sheet EXCEPT SELECT package_name FROM packages)
    UNION ALL
    SELECT 'course_orders', (SELECT count(*) FROM course_orders), count(*), 2
    FROM sheet WHERE is_accepted
)
SELECT table_name, stored_rows, stored_rows + added AS rows_after_first,
       stored_rows + added * loads_that_add AS rows_after_second, rows_after_second AS distinct_ids
FROM growth
