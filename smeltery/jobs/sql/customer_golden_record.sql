-- The newest known attributes of each group of linked accounts.
WITH alike AS (SELECT customer_id_a, customer_id_b FROM {{customer_duplicate_candidates}}),
links AS MATERIALIZED (
    FROM {{number_links}}
    UNION FROM alike
    UNION SELECT customer_id_b, customer_id_a FROM alike
),
accounts AS (
    SELECT *, row_number() OVER (ORDER BY create_date DESC NULLS LAST, customer_key) AS place
    FROM {{dim_customers}} JOIN {{masters}} USING (customer_id)
)
SELECT master_id, count(DISTINCT customer_id) AS account_count,
       arg_min(first_name, place) FILTER (first_name NOT IN ('', 'n/a')) AS first_name,
       arg_min(last_name, place) FILTER (last_name NOT IN ('', 'n/a')) AS last_name,
       arg_min(country, place) FILTER (country NOT IN ('', 'n/a')) AS country,
       arg_min(marital_status, place) FILTER (marital_status NOT IN ('', 'n/a')) AS marital_status,
       arg_min(gender, place) FILTER (gender NOT IN ('', 'n/a')) AS gender,
       arg_min(birthdate, place) FILTER (birthdate IS NOT NULL) AS birthdate
FROM accounts
GROUP BY master_id
