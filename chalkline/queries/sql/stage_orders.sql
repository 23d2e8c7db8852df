SELECT row_id, 1000::BIGINT AS user_id, course_name, subject_list AS subjects,
       duration AS package_name, day AS order_date, amount_decimal AS amount,
       'completed' AS payment_status
FROM {{_raw_rows}} WHERE NOT is_blank
