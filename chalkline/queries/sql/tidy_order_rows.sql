SELECT row_id, name, source, order_date, amount, subjects, course_name, duration
FROM {{_sheet_cells}} WHERE row_id IS NOT NULL AND NOT is_blank
