SELECT file_name, count(line_no) AS data_lines,
       count(*) FILTER (is_blank) AS blank_lines,
       count(*) FILTER (reasons <> []) AS rejected_rows,
       count(*) FILTER (is_accepted) AS loaded_rows,
       count(*) FILTER (is_accepted AND parsed_at IS NULL) AS defaulted_dates,
       count(*) FILTER (is_accepted AND NOT is_number) AS defaulted_amounts,
       coalesce(sum(amount_decimal) FILTER (is_accepted), 0)::DECIMAL(20, 2) AS loaded_amount,
       ceil((loaded_rows + rejected_rows) / 1000)::BIGINT AS total_batches
FROM (SELECT DISTINCT file_name FROM order_csv_lines) LEFT JOIN {{_export_rows}} USING (file_name)
GROUP BY file_name
