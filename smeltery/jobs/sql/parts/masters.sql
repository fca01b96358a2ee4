-- Each customer id with the smallest id that it reaches over the two-way table "links".
WITH RECURSIVE reached (customer_id, origin) AS (
    SELECT cst_id, cst_id FROM {{silver_customers}}
    UNION
    SELECT b, origin FROM reached JOIN links ON a = customer_id AND b > origin
)
SELECT customer_id, min(origin) AS master_id FROM reached GROUP BY ALL
