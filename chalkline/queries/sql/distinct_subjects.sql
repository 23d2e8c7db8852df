SELECT DISTINCT unnest(subject_list) AS subject_name FROM {{_raw_rows}} WHERE names_fit
