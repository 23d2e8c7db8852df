SELECT min(order_id) AS first_order_id, user_id, course_id, package_id, order_date, amount,
       payment_status, count(*) AS copies, (amount * (count(*) - 1))::DECIMAL(20, 2) AS surplus_amount
FROM course_orders
GROUP BY user_id, course_id, package_id, order_date, amount, payment_status HAVING count(*) > 1
