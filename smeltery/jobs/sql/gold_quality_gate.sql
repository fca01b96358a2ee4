-- Key uniqueness and fact linkage of the star schema.
WITH results (check_name, rows_checked, violations) AS (
    SELECT 'customer_key_unique', coalesce(sum(n), 0)::BIGINT, count(*) FILTER (n > 1)
    FROM (SELECT count(*) AS n FROM {{dim_customers}} GROUP BY customer_key)
    UNION ALL
    SELECT 'product_key_unique', coalesce(sum(n), 0)::BIGINT, count(*) FILTER (n > 1)
    FROM (SELECT count(*) AS n FROM {{dim_products}} GROUP BY product_key)
    UNION ALL
    SELECT 'fact_linkage', count(*), count(*) - count(customer_key + product_key)
    FROM {{fact_sales}}
)
SELECT *, violations = 0 AS passed, max(violations) OVER () = 0 AS released FROM results
