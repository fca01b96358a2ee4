-- Raw spellings beside their standard values. Copies of the raw columns pass through cleansing.
WITH raw_customers AS (
    SELECT *, cst_gndr AS old_gender, cst_marital_status AS old_status FROM crm_cust_info
),
raw_products AS (SELECT *, prd_line AS old FROM crm_prd_info),
raw_extras AS (SELECT *, gen AS old FROM erp_cust_az12),
raw_locations AS (SELECT *, cntry AS old FROM erp_loc_a101),
cells (column_name, old_value, new_value) AS (
    WITH crm_cust_info AS (FROM raw_customers), crm_prd_info AS (FROM raw_products),
         erp_cust_az12 AS (FROM raw_extras), erp_loc_a101 AS (FROM raw_locations)
    SELECT 'cst_gndr', old_gender, cst_gndr FROM {{typed_customers}}
    UNION ALL SELECT 'cst_marital_status', old_status, cst_marital_status FROM {{typed_customers}}
    UNION ALL SELECT 'prd_line', old, prd_line FROM {{typed_products}}
    UNION ALL SELECT 'gen', old, gen FROM {{silver_customer_extras}}
    UNION ALL SELECT 'cntry', old, cntry FROM {{silver_locations}}
)
SELECT *, count(*) AS row_count FROM cells GROUP BY ALL
