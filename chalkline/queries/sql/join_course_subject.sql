SELECT * EXCLUDE (subject_id, month) FROM {{_named_orders}}
