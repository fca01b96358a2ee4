-- Cleansed ERP rows whose number differs from that of every customer.
FROM (
    SELECT 'erp_cust_az12' AS table_name, cid FROM {{silver_customer_extras}}
    UNION ALL SELECT 'erp_loc_a101', cid FROM {{silver_locations}}
)
WHERE cid != ALL (SELECT cst_key FROM {{silver_customers}})
