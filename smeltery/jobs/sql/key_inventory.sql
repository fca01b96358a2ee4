-- The rows of each silver table per customer number and per category id.
SELECT key_name, table_name, key_value, count(*) AS row_count
FROM (
    SELECT 'customer_number', 'crm_cust_info', cst_key FROM {{silver_customers}}
    UNION ALL SELECT 'customer_number', 'erp_cust_az12', cid FROM {{silver_customer_extras}}
    UNION ALL SELECT 'customer_number', 'erp_loc_a101', cid FROM {{silver_locations}}
    UNION ALL SELECT 'category_id', 'crm_prd_info', cat_id FROM {{silver_products}}
    UNION ALL SELECT 'category_id', 'erp_px_cat_g1v2', id FROM {{silver_categories}}
) AS listed (key_name, table_name, key_value)
GROUP BY ALL
