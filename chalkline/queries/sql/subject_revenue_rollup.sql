SELECT CASE WHEN month IS NULL AND subject_name IS NULL THEN 'total' WHEN month IS NULL THEN 'subject'
            WHEN subject_name IS NULL THEN 'month' ELSE 'month_subject' END AS grain,
       month, subject_name, count(*) AS sales_count, count(DISTINCT user_id) AS buyer_count,
       sum(amount)::DECIMAL(20, 2) AS total_revenue
FROM {{_named_orders}} GROUP BY CUBE (month, subject_name) HAVING count(*) > 0
