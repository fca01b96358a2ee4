-- Accounts of one birth date and country whose names are at most two edits apart. DuckDB counts
-- edits in bytes, so the characters of each pair of names are first mapped to single bytes.
WITH people AS (
    SELECT customer_id, birthdate, country,
           string_split(lower(first_name || ' ' || last_name), '') AS letters
    FROM {{dim_customers}}
    WHERE country != 'n/a' AND first_name != '' AND last_name != ''
),
pairs AS (
    SELECT a.customer_id AS customer_id_a, b.customer_id AS customer_id_b,
           [a.letters, b.letters] AS names, list_distinct(a.letters || b.letters) AS alphabet
    FROM people AS a JOIN people AS b USING (birthdate, country)
    WHERE a.customer_id < b.customer_id
),
narrowed AS (
    SELECT * REPLACE (
        [
            array_to_string([chr(list_position(alphabet, letter)) FOR letter IN name], '')
            FOR name IN names
        ] AS names
    )
    FROM pairs
)
SELECT customer_id_a, customer_id_b, min(levenshtein(names[1], names[2]))::INTEGER AS name_distance
FROM narrowed
GROUP BY ALL
HAVING name_distance <= 2
