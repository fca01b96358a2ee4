-- One row per cell of the columns that cleansing types, with whether its text can be read.
WITH readings AS (
    SELECT *,
        regexp_extract(raw_value, '^ *([+-]?[0-9]+) *$', 1) AS digits,
        CASE WHEN column_name IN ('cst_id', 'prd_id', 'sls_cust_id') THEN 'bigint'
             WHEN column_name IN ('prd_cost', 'sls_sales', 'sls_quantity', 'sls_price') THEN 'int'
             WHEN column_name IN ('cst_create_date', 'prd_start_dt', 'bdate') THEN 'date'
             WHEN column_name IN ('sls_order_dt', 'sls_ship_dt', 'sls_due_dt') THEN 'date'
        END AS target_type
    FROM {{bronze_cells}}
)
SELECT table_name, column_name, raw_value, target_type,
       CASE WHEN target_type = 'bigint' THEN TRY_CAST(digits AS BIGINT) IS NOT NULL
            WHEN target_type = 'int' THEN TRY_CAST(digits AS INTEGER) IS NOT NULL
            WHEN raw_value IS NULL OR trim(raw_value) < '0001' THEN false
            WHEN table_name = 'crm_sales_details'
                THEN regexp_full_match(raw_value, '[0-9]{8} *')
                 AND try_strptime(trim(raw_value), '%Y%m%d') IS NOT NULL
            ELSE regexp_full_match(raw_value, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
                 AND TRY_CAST(trim(raw_value) AS DATE) IS NOT NULL
       END AS is_readable
FROM readings
WHERE target_type IS NOT NULL
