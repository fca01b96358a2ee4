-- Product rows whose number of occurrences the deliveries change.
WITH survivors AS (FROM {{surviving_products}}),
versions AS (
    SELECT false AS is_new, * FROM {{dim_products}}
    UNION ALL
    SELECT true, * FROM (WITH crm_prd_info AS (FROM survivors) FROM {{dim_products}})
)
SELECT * EXCLUDE (is_new, product_key),
       count(*) FILTER (NOT is_new) AS old_count, count(*) FILTER (is_new) AS new_count
FROM versions
GROUP BY ALL
HAVING old_count != new_count
