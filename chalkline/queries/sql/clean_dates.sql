SELECT row_id, parsed_at, day AS order_date FROM {{_raw_rows}}
