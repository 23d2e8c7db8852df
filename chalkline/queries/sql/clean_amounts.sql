SELECT row_id, amount_decimal, amount_integer, amount_strict FROM {{_raw_rows}}
