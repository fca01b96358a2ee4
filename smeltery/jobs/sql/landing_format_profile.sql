-- The values of each column, counted by their pattern of digits, capitals and small letters.
SELECT table_name, column_name,
       raw_value.regexp_replace('\p{Ll}+', 'a', 'g')
                .regexp_replace('\p{Lu}', 'A', 'g')
                .regexp_replace('[0-9]', '9', 'g') AS shape,
       count(*) AS row_count
FROM {{bronze_cells}}
WHERE raw_value IS NOT NULL
GROUP BY ALL
