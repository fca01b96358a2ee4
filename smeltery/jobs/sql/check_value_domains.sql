-- The values of each coded column.
WITH cells (column_name, domain_value) AS (
    SELECT 'cst_gndr', cst_gndr FROM {{silver_customers}}
    UNION ALL SELECT 'cst_marital_status', cst_marital_status FROM {{silver_customers}}
    UNION ALL SELECT 'prd_line', prd_line FROM {{silver_products}}
    UNION ALL SELECT 'gen', gen FROM {{silver_customer_extras}}
    UNION ALL SELECT 'cntry', cntry FROM {{silver_locations}}
    UNION ALL SELECT 'cat', cat FROM erp_px_cat_g1v2
    UNION ALL SELECT 'subcat', subcat FROM erp_px_cat_g1v2
    UNION ALL SELECT 'maintenance', maintenance FROM erp_px_cat_g1v2
)
SELECT *, count(*) AS row_count FROM cells GROUP BY ALL
