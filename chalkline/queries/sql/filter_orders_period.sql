FROM course_orders WHERE strftime(order_date, '%Y-%m') = '2023-01' AND course_id IS NOT NULL
