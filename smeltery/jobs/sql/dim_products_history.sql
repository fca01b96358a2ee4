-- All product versions, numbered.
SELECT row_number() OVER (
           ORDER BY product_number NULLS FIRST, start_date NULLS FIRST, product_id NULLS FIRST,
               product_name NULLS FIRST, category_id NULLS FIRST, category NULLS FIRST,
               subcategory NULLS FIRST, maintenance NULLS FIRST, cost, product_line,
               end_date NULLS FIRST
       ) AS version_key,
       *, end_date IS NULL AS is_current
FROM {{product_versions}}
