WITH first_rows AS (
    SELECT * FROM {{_sheet_cells}} WHERE row_id IS NULL AND NOT is_blank
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_no) <= 100
),
cells AS (
    FROM first_rows UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (name, source, order_date, amount, subjects, course_name, duration)
    )
),
counts AS (
    SELECT file_name, column_name, count(cell) AS filled_cells,
           count(*) FILTER (is_number) AS number_cells, count(amount_strict) AS integer_cells,
           count(parsed_at) AS date_cells, bool_or(regexp_matches(cell, '[ ,]')) AS needs_cleaning,
           CASE filled_cells WHEN 0 THEN 'string' WHEN integer_cells THEN 'bigint'
                WHEN number_cells THEN 'double' WHEN date_cells THEN 'timestamp' ELSE 'string'
           END AS cleaned_type
    FROM cells LEFT JOIN {{_cell_readings}} USING (cell)
    GROUP BY file_name, column_name
)
SELECT file_name, column_name, filled_cells, number_cells, integer_cells, date_cells,
       if(cleaned_type IN ('bigint', 'double') AND NOT needs_cleaning, cleaned_type, 'string') AS raw_type,
       cleaned_type
FROM counts
