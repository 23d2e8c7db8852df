SELECT subject_name, subject_id, false AS is_new FROM subjects
UNION ALL
SELECT subject_name,
       (SELECT coalesce(max(subject_id), 0) FROM subjects) + row_number() OVER (ORDER BY subject_name),
       true
FROM (
    SELECT unnest(subject_list) AS subject_name FROM {{_raw_rows}} WHERE names_fit
    EXCEPT SELECT subject_name FROM subjects
)
