SELECT name, source, parsed_at AS order_date, amount_integer AS amount, subjects, course_name, duration
FROM {{_raw_rows}} WHERE NOT is_blank
