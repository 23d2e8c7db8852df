WITH sheet AS (SELECT * FROM {{_raw_rows}} WHERE NOT is_blank),
offers AS (SELECT * FROM courses JOIN subjects USING (subject_id))
SELECT row_id, course_id, subject_name, package_id
FROM sheet
LEFT JOIN offers ON offers.course_name = sheet.course_name AND list_contains(subject_list, subject_name)
LEFT JOIN packages ON package_name = duration
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY list_position(subject_list, subject_name)) = 1
