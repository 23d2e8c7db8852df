SELECT strftime(parsed_at, '%Y-%m') AS month, source, count(*) AS order_count,
       sum(amount_decimal)::DECIMAL(20, 2) AS total_revenue
FROM {{_raw_rows}} WHERE is_accepted GROUP BY ALL
