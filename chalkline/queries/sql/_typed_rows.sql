-- Every sheet row with its typed values and the limits that it breaks.
SELECT sheet.*, dates.parsed_at, coalesce(dates.parsed_at::DATE, DATE '2024-02-01') AS day,
       amounts.is_number, amounts.amount_decimal, amounts.amount_integer, amounts.amount_strict,
       list_filter(
           list_transform(
               string_split(coalesce(subjects, ''), ','),
               lambda piece: regexp_replace(piece, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
           ),
           lambda piece: piece <> ''
       ) AS subject_list,
       list_filter([
           if(list_max([length(piece) FOR piece IN subject_list]) > 100, 'subject_too_long', NULL),
           if(length(course_name) > 255, 'course_too_long', NULL),
           if(length(duration) > 255, 'package_too_long', NULL),
           if(amounts.amount_decimal IS NULL, 'amount_overflow', NULL)
       ], lambda reason: reason IS NOT NULL) AS reasons,
       NOT is_blank AND reasons = [] AS is_accepted,
       reasons IN ([], ['amount_overflow']) AS names_fit
FROM {{_sheet_cells}} AS sheet
JOIN {{_cell_readings}} AS dates ON sheet.order_date IS NOT DISTINCT FROM dates.cell
JOIN {{_cell_readings}} AS amounts ON sheet.amount IS NOT DISTINCT FROM amounts.cell
