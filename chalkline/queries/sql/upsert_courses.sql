WITH all_subjects AS {{upsert_subjects}},
stored AS (SELECT course_name, subject_name, course_id FROM courses JOIN subjects USING (subject_id)),
unknown AS (
    SELECT course_name, unnest(subject_list) AS subject_name
    FROM {{_raw_rows}} WHERE names_fit AND course_name IS NOT NULL
    EXCEPT SELECT course_name, subject_name FROM stored
)
SELECT *, false AS is_new FROM stored
UNION ALL
SELECT course_name, subject_name,
       (SELECT coalesce(max(course_id), 0) FROM courses) + row_number() OVER (ORDER BY course_name, subject_id),
       true
FROM unknown JOIN all_subjects USING (subject_name)
