SELECT * FROM {{_typed_rows}} WHERE row_id IS NOT NULL
