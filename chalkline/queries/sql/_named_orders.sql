-- The stored orders whose course and subject are known.
SELECT *, strftime(order_date, '%Y-%m') AS month
FROM course_orders JOIN courses USING (course_id) JOIN subjects USING (subject_id)
