SELECT package_name, package_id, false AS is_new FROM packages
UNION ALL
SELECT duration,
       (SELECT coalesce(max(package_id), 0) FROM packages) + row_number() OVER (ORDER BY duration),
       true
FROM (
    SELECT duration FROM {{_raw_rows}} WHERE names_fit AND duration IS NOT NULL
    EXCEPT SELECT package_name FROM packages
)
