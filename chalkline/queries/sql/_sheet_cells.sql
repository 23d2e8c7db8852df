-- Every sheet row, from raw_orders (by row_id) and from the exports (by file_name and line_no),
-- with null tokens turned into nulls. Header lines are left out.
WITH split AS (
    SELECT file_name, line_no,
           list_transform(
               regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
               lambda cell: if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell)
           ) AS cells
    FROM order_csv_lines
),
headers AS (
    SELECT file_name, min(line_no) AS header_no, arg_min(cells, line_no) AS titles,
           ['name', 'source', 'order_date', 'amount', 'subjects', 'course_name', 'duration'] AS names
    FROM split GROUP BY file_name
),
layouts AS (
    SELECT file_name, header_no,
           if(NOT list_contains(titles, '')
              AND list_has_all(titles, names)
              AND len(list_filter(titles, lambda title: list_contains(names, title))) = 7,
              list_transform(names, lambda name: list_position(titles, name)),
              [1, 2, 3, 4, 5, 6, 7]) AS places
    FROM headers
),
picked AS (
    SELECT file_name, line_no, list_select(cells, places) AS cells
    FROM split JOIN layouts USING (file_name) WHERE line_no > header_no
    UNION ALL BY NAME
    SELECT row_id, [name, source, order_date, amount, subjects, course_name, duration] AS cells
    FROM raw_orders
),
cleaned AS (
    SELECT row_id, file_name, line_no,
           list_transform(cells, lambda cell: if(cell IN (
               '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
               '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
           ), NULL, cell)) AS c
    FROM picked
)
SELECT row_id, file_name, line_no, c[1] AS name, c[2] AS source, c[3] AS order_date, c[4] AS amount,
       c[5] AS subjects, c[6] AS course_name, c[7] AS duration, list_count(c) = 0 AS is_blank
FROM cleaned
