-- Pairs of customer ids that share a customer number, in both directions.
WITH numbers AS (
    SELECT DISTINCT cst_id, cst_key FROM {{typed_customers}} WHERE trim(cst_key, ' ') != ''
)
SELECT one.cst_id AS a, other.cst_id AS b
FROM numbers AS one JOIN numbers AS other USING (cst_key)
WHERE a != b
