-- Current product versions, numbered.
SELECT row_number() OVER (
           ORDER BY start_date NULLS FIRST, product_number NULLS FIRST, product_id NULLS FIRST,
               product_name NULLS FIRST, category_id NULLS FIRST, category NULLS FIRST,
               subcategory NULLS FIRST, maintenance NULLS FIRST, cost, product_line
       ) AS product_key,
       * EXCLUDE (end_date)
FROM {{product_versions}}
WHERE end_date IS NULL
