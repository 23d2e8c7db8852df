SELECT file_name, name, source, order_date, amount, subjects, course_name, duration
FROM {{_sheet_cells}} WHERE row_id IS NULL AND NOT is_blank
