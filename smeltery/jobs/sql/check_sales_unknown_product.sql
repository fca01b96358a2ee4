-- Cleansed lines whose product differs from every product version.
FROM {{silver_sales}} WHERE sls_prd_key != ALL (SELECT prd_key FROM {{silver_products}})
