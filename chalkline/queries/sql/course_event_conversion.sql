WITH activity(month, course_id, kind) AS (
    SELECT strftime(ts, '%Y-%m'), course_id, event_type
    FROM {{_events}} WHERE event_type IN ('view', 'click', 'purchase')
    UNION ALL SELECT strftime(order_date, '%Y-%m'), course_id, 'order' FROM course_orders
)
SELECT month, course_id, course_name,
       count(*) FILTER (kind = 'view') AS view_count, count(*) FILTER (kind = 'click') AS click_count,
       count(*) FILTER (kind = 'purchase') AS purchase_count, count(*) FILTER (kind = 'order') AS sales_count,
       purchase_count / nullif(view_count, 0) AS purchase_rate
FROM activity JOIN courses USING (course_id) GROUP BY 1, 2, 3
