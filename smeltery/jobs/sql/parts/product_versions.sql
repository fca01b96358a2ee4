-- Every product version with every matching category row, under business names.
FROM (
    SELECT prd_id, prd_key, prd_nm, cat_id, cat, subcat, maintenance, prd_cost, prd_line,
           prd_start_dt, prd_end_dt
    FROM {{silver_products}} LEFT JOIN {{silver_categories}} ON cat_id = id
) AS named (
    product_id, product_number, product_name, category_id, category, subcategory, maintenance,
    cost, product_line, start_date, end_date
)
