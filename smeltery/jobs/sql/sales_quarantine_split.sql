-- Cleansed lines with at least one fault.
SELECT * FROM (
    SELECT COLUMNS('^sls_'),
           concat_ws(
               ',',
               if(bad_amount, 'amount', NULL),
               if(sls_cust_id IN (SELECT cst_id FROM {{silver_customers}}), NULL, 'customer'),
               if(lacks_date OR ordered_late, 'date', NULL),
               if(sls_prd_key IN (SELECT prd_key FROM {{silver_products}}), NULL, 'product')
           ) AS reasons
    FROM {{judged_sales}}
)
WHERE reasons != ''
