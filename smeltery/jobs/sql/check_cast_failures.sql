-- Raw values that are not null but read as null.
SELECT table_name, column_name, raw_value, target_type, count(*) AS row_count
FROM {{typed_cells}}
WHERE raw_value IS NOT NULL AND NOT is_readable
GROUP BY ALL
