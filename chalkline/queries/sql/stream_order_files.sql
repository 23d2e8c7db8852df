SELECT strftime(day, '%Y-%m') AS month, count(*) AS order_count,
       sum(amount_decimal)::DECIMAL(20, 2) AS total_revenue, count(DISTINCT file_name) AS file_count
FROM {{_export_rows}} WHERE is_accepted GROUP BY month
