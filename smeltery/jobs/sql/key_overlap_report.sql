-- Key overlap of the five relations between silver tables.
SELECT 'sales_customer' AS relation, * FROM (
    WITH lefts AS (SELECT sls_cust_id AS k FROM {{silver_sales}}),
         rights AS (SELECT cst_id AS k FROM {{silver_customers}})
    FROM {{key_overlap}}
)
UNION ALL
SELECT 'sales_product' AS relation, * FROM (
    WITH lefts AS (SELECT sls_prd_key AS k FROM {{silver_sales}}),
         rights AS (SELECT prd_key AS k FROM {{silver_products}})
    FROM {{key_overlap}}
)
UNION ALL
SELECT 'extras_customer' AS relation, * FROM (
    WITH lefts AS (SELECT cid AS k FROM {{silver_customer_extras}}),
         rights AS (SELECT cst_key AS k FROM {{silver_customers}})
    FROM {{key_overlap}}
)
UNION ALL
SELECT 'location_customer' AS relation, * FROM (
    WITH lefts AS (SELECT cid AS k FROM {{silver_locations}}),
         rights AS (SELECT cst_key AS k FROM {{silver_customers}})
    FROM {{key_overlap}}
)
UNION ALL
SELECT 'product_category' AS relation, * FROM (
    WITH lefts AS (SELECT cat_id AS k FROM {{silver_products}}),
         rights AS (SELECT id AS k FROM {{silver_categories}})
    FROM {{key_overlap}}
)
