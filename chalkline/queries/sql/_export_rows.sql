SELECT * FROM {{_typed_rows}} WHERE row_id IS NULL
