-- The number of findings per check and subject.
WITH results (check_name, subject, violations) AS (
    SELECT 'check_duplicate_keys', 'crm_cust_info', count(*)
    FROM {{check_duplicate_keys}} WHERE table_name = 'crm_cust_info' AND layer = 'silver'
    UNION ALL SELECT 'check_duplicate_keys', 'crm_prd_info', count(*)
    FROM {{check_duplicate_keys}} WHERE table_name = 'crm_prd_info' AND layer = 'silver'
    UNION ALL SELECT 'check_untrimmed_text', 'crm_prd_info', count(*)
    FROM {{check_untrimmed_text}} WHERE table_name = 'crm_prd_info'
    UNION ALL SELECT 'check_untrimmed_text', 'erp_px_cat_g1v2', count(*)
    FROM {{check_untrimmed_text}} WHERE table_name = 'erp_px_cat_g1v2'
    UNION ALL SELECT 'check_product_cost', 'crm_prd_info', count(*)
    FROM {{check_product_cost}}
    UNION ALL SELECT 'check_product_date_order', 'crm_prd_info', count(*)
    FROM {{check_product_date_order}} WHERE layer = 'silver'
    UNION ALL SELECT 'check_sales_unknown_product', 'crm_sales_details', count(*)
    FROM {{check_sales_unknown_product}}
    UNION ALL SELECT 'check_sales_unknown_customer', 'crm_sales_details', count(*)
    FROM {{check_sales_unknown_customer}}
    UNION ALL SELECT 'check_sales_date_order', 'crm_sales_details', count(*)
    FROM {{check_sales_date_order}}
    UNION ALL SELECT 'check_sales_amounts', 'crm_sales_details', count(*)
    FROM {{check_sales_amounts}}
    UNION ALL SELECT 'check_sales_date_digits', 'sls_order_dt', count(*)
    FROM {{check_sales_date_digits}} WHERE column_name = 'sls_order_dt'
    UNION ALL SELECT 'check_sales_date_digits', 'sls_ship_dt', count(*)
    FROM {{check_sales_date_digits}} WHERE column_name = 'sls_ship_dt'
    UNION ALL SELECT 'check_sales_date_digits', 'sls_due_dt', count(*)
    FROM {{check_sales_date_digits}} WHERE column_name = 'sls_due_dt'
    UNION ALL SELECT 'check_erp_unknown_customers', 'erp_cust_az12', count(*)
    FROM {{check_erp_unknown_customers}} WHERE table_name = 'erp_cust_az12'
    UNION ALL SELECT 'check_erp_unknown_customers', 'erp_loc_a101', count(*)
    FROM {{check_erp_unknown_customers}} WHERE table_name = 'erp_loc_a101'
    UNION ALL SELECT 'check_birthdate_range', 'erp_cust_az12', count(*)
    FROM {{check_birthdate_range}} WHERE layer = 'silver'
    UNION ALL SELECT 'check_unused_categories', 'erp_px_cat_g1v2', count(*)
    FROM {{check_unused_categories}}
)
SELECT *, violations = 0 AS passed FROM results
