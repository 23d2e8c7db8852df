SELECT DISTINCT course_name, unnest(subject_list) AS subject_name
FROM {{_raw_rows}} WHERE names_fit AND course_name IS NOT NULL
