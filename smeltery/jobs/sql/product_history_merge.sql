-- The product history of the raw rows that survive all deliveries.
WITH survivors AS (FROM {{surviving_products}})
FROM (WITH crm_prd_info AS (FROM survivors) FROM {{silver_products}})
