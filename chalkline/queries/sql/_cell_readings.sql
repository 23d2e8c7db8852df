-- Every distinct cell text, read as a number and as a date.
WITH texts AS (
    SELECT DISTINCT unnest([name, source, order_date, amount, subjects, course_name, duration]) AS cell
    FROM {{_sheet_cells}}
),
parts AS (
    SELECT cell,
           replace(replace(cell, ' ', ''), ',', '.') AS digits,
           regexp_full_match(digits, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') IS TRUE AS is_number,
           if(is_number, try_cast(digits AS DECIMAL(38, 18)), 0) AS value,
           trim(cell, ' ')[1:10] AS day_text,
           trim(cell, ' ')[11:] AS time_text,
           CASE WHEN regexp_full_match(day_text, '\d{4}-\d\d-\d\d|\d\d[./]\d\d[./]\d{4}')
                THEN try_strptime(day_text, ['%Y-%m-%d', '%m.%d.%Y', '%m/%d/%Y', '%d.%m.%Y', '%d/%m/%Y'])
           END AS day
    FROM texts
)
SELECT cell, is_number,
       CASE WHEN abs(value) < 99999999.995 THEN round(value, 2)::DECIMAL(10, 2) END AS amount_decimal,
       try_cast(trunc(value) AS BIGINT) AS amount_integer,
       if(regexp_full_match(digits, '[+-]?\d+'), try_cast(digits AS BIGINT), NULL) AS amount_strict,
       CASE WHEN year(day) < 1 THEN NULL
            WHEN time_text = '' THEN day
            WHEN regexp_full_match(time_text, '[ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?')
            THEN day::DATE + time_text[2:]::TIME
       END AS parsed_at
FROM parts
