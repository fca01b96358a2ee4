-- The latest of all delivered rows per customer, compared with the extract's.
WITH delivered AS (FROM {{all_customer_rows}}),
earlier AS (FROM {{silver_customers}}),
later AS (WITH crm_cust_info AS (FROM delivered) FROM {{silver_customers}})
SELECT later.*,
       CASE WHEN earlier.cst_id IS NULL THEN 'inserted'
            WHEN earlier IS DISTINCT FROM later THEN 'updated'
            ELSE 'unchanged'
       END AS change_type
FROM later LEFT JOIN earlier ON earlier.cst_id = later.cst_id
