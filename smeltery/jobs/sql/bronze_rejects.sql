-- Data lines with the wrong number of fields.
SELECT feed, file_name, line AS raw_line, field_count, expected_count,
       if(field_count < expected_count, 'too_few_fields', 'too_many_fields') AS reason
FROM {{split_lines}}
WHERE is_data AND NOT lands
