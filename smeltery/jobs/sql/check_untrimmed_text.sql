-- Descriptive texts that start or end with a space.
WITH texts (layer, table_name, column_name, text_value) AS (
    SELECT 'bronze', 'crm_cust_info', name, value
    FROM crm_cust_info UNPIVOT (value FOR name IN (cst_firstname, cst_lastname))
    UNION ALL
    SELECT 'silver', 'crm_cust_info', name, value
    FROM {{silver_customers}} UNPIVOT (value FOR name IN (cst_firstname, cst_lastname))
    UNION ALL
    SELECT 'bronze', 'crm_prd_info', name, value
    FROM crm_prd_info UNPIVOT (value FOR name IN (prd_nm))
    UNION ALL
    SELECT 'silver', 'crm_prd_info', name, value
    FROM {{silver_products}} UNPIVOT (value FOR name IN (prd_nm))
    UNION ALL
    SELECT 'bronze', 'erp_px_cat_g1v2', name, value
    FROM erp_px_cat_g1v2 UNPIVOT (value FOR name IN (cat, subcat, maintenance))
    UNION ALL
    SELECT 'silver', 'erp_px_cat_g1v2', name, value
    FROM {{silver_categories}} UNPIVOT (value FOR name IN (cat, subcat, maintenance))
)
SELECT *, count(*) AS row_count
FROM texts
WHERE text_value LIKE ' %' OR text_value LIKE '% '
GROUP BY ALL
