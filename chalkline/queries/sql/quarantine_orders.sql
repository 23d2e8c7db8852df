SELECT row_id, reasons FROM {{_raw_rows}} WHERE reasons <> []
