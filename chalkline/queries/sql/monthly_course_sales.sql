WITH sales AS (
    SELECT date_trunc('month', order_date)::DATE AS month, course_id, count(*) AS sales_count,
           sum(amount)::DECIMAL(20, 2) AS total_revenue
    FROM course_orders WHERE course_id IS NOT NULL GROUP BY ALL
)
SELECT sales.*, sales.sales_count - coalesce(earlier.sales_count, 0) AS sales_change
FROM sales LEFT JOIN sales AS earlier
  ON earlier.course_id = sales.course_id AND earlier.month + INTERVAL 1 MONTH = sales.month
