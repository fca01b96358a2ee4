-- What each file contributes to bronze and to the quarantine.
SELECT feed, file_name,
       count(*) FILTER (lands) AS landed_rows,
       sum(if(lands, field_count - list_count(fields), 0))::BIGINT AS null_fields,
       count(*) FILTER (NOT lands) AS rejected_lines
FROM {{split_lines}}
WHERE is_data
GROUP BY ALL
