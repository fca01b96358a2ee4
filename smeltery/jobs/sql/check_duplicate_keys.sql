-- Primary keys that are null or repeated.
WITH keys (layer, table_name, key_value) AS (
    SELECT 'bronze', 'crm_cust_info', cst_id::VARCHAR FROM crm_cust_info
    UNION ALL SELECT 'silver', 'crm_cust_info', cst_id::VARCHAR FROM {{silver_customers}}
    UNION ALL SELECT 'bronze', 'crm_prd_info', prd_id::VARCHAR FROM crm_prd_info
    UNION ALL SELECT 'silver', 'crm_prd_info', prd_id::VARCHAR FROM {{silver_products}}
    UNION ALL SELECT 'bronze', 'erp_cust_az12', cid::VARCHAR FROM erp_cust_az12
    UNION ALL SELECT 'silver', 'erp_cust_az12', cid::VARCHAR FROM {{silver_customer_extras}}
    UNION ALL SELECT 'bronze', 'erp_loc_a101', cid::VARCHAR FROM erp_loc_a101
    UNION ALL SELECT 'silver', 'erp_loc_a101', cid::VARCHAR FROM {{silver_locations}}
    UNION ALL SELECT 'bronze', 'erp_px_cat_g1v2', id::VARCHAR FROM erp_px_cat_g1v2
    UNION ALL SELECT 'silver', 'erp_px_cat_g1v2', id::VARCHAR FROM {{silver_categories}}
)
SELECT *, count(*) AS row_count
FROM keys
GROUP BY ALL
HAVING key_value IS NULL OR row_count > 1
