-- Raw values of more than 50 characters.
SELECT *, length(raw_value)::INTEGER AS value_length, count(*) AS row_count
FROM {{bronze_cells}}
WHERE length(raw_value) > 50
GROUP BY ALL
