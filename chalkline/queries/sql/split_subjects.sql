SELECT row_id, subject_list, subject_list[1] AS first_subject FROM {{_raw_rows}}
