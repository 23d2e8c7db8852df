SELECT row_id,
       (SELECT coalesce(max(order_id), 0) FROM course_orders) + row_number() OVER (ORDER BY row_id) AS order_id
FROM {{_raw_rows}} WHERE is_accepted
