-- Periods in which more than one version of a product number is valid.
WITH versions AS (FROM {{silver_products}}),
boundaries AS (
    SELECT prd_key, prd_start_dt AS day FROM versions
    UNION
    SELECT prd_key, prd_end_dt + 1 FROM versions
),
counted AS (
    SELECT boundaries.prd_key, day, count(prd_start_dt) AS version_count
    FROM boundaries
    LEFT JOIN versions
        ON versions.prd_key = boundaries.prd_key
       AND prd_start_dt <= day AND day <= coalesce(prd_end_dt, day)
    WHERE day IS NOT NULL
    GROUP BY ALL
),
changes AS (
    FROM counted
    QUALIFY version_count != lag(version_count, 1, 0) OVER (PARTITION BY prd_key ORDER BY day)
)
SELECT prd_key, day AS valid_from,
       lead(day) OVER (PARTITION BY prd_key ORDER BY day) - 1 AS valid_to, version_count
FROM changes
QUALIFY version_count > 1
