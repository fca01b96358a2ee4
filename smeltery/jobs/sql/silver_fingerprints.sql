-- Sums of the leading digits of each row's MD5 hash, by table and by the hash's last digit.
WITH texts (table_name, fields) AS (
    SELECT 'crm_cust_info', [*COLUMNS(*)]
    FROM (SELECT COLUMNS(*)::VARCHAR FROM {{silver_customers}})
    UNION ALL
    SELECT 'crm_prd_info', [*COLUMNS(*)]
    FROM (SELECT COLUMNS(*)::VARCHAR FROM {{silver_products}})
    UNION ALL
    SELECT 'crm_sales_details', [*COLUMNS(*)]
    FROM (SELECT COLUMNS(*)::VARCHAR FROM {{silver_sales}})
    UNION ALL
    SELECT 'erp_cust_az12', [*COLUMNS(*)]
    FROM (SELECT COLUMNS(*)::VARCHAR FROM {{silver_customer_extras}})
    UNION ALL
    SELECT 'erp_loc_a101', [*COLUMNS(*)]
    FROM (SELECT COLUMNS(*)::VARCHAR FROM {{silver_locations}})
    UNION ALL
    SELECT 'erp_px_cat_g1v2', [*COLUMNS(*)]
    FROM (SELECT COLUMNS(*)::VARCHAR FROM {{silver_categories}})
),
hashed AS (
    SELECT table_name,
           md5(array_to_string([coalesce(length(v) || ':' || v, '-') FOR v IN fields], '')) AS hash
    FROM texts
)
SELECT table_name, right(hash, 1) AS bucket, count(*) AS row_count,
       sum(('0x' || left(hash, 15))::BIGINT)::VARCHAR AS checksum
FROM hashed
GROUP BY ALL
