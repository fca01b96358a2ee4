-- The latest cleansed row of each customer id.
SELECT *
FROM {{typed_customers}}
WHERE cst_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY cst_id
    ORDER BY cst_create_date DESC NULLS LAST,
             cst_key NULLS LAST, cst_firstname NULLS LAST, cst_lastname NULLS LAST,
             cst_marital_status, cst_gndr
)
