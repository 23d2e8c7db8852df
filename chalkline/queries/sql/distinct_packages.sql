SELECT DISTINCT duration AS package_name FROM {{_raw_rows}} WHERE names_fit AND duration IS NOT NULL
