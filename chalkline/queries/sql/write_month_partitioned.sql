SELECT strftime(order_date, '%Y-%m') AS month, count(*) AS order_count,
       count(DISTINCT course_id) AS course_count, sum(amount)::DECIMAL(20, 2) AS total_amount,
       min(order_date) AS first_date, max(order_date) AS last_date
FROM course_orders GROUP BY month
