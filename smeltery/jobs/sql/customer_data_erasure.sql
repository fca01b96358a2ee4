-- The personal columns of both layers, without the values of lapsed customers.
WITH customers AS (
    SELECT *, regexp_replace(upper(trim(cst_key, ' ')), '^(NAS)+', '') AS number,
           (cst_create_date < DATE '2022-02-01') IS TRUE AND NOT EXISTS (
               FROM {{silver_sales}} WHERE sls_cust_id = cst_id AND sls_order_dt >= DATE '2022-02-01'
           ) AS is_lapsed
    FROM {{silver_customers}}
),
names AS (
    SELECT 'bronze' AS layer, cst_id AS key_value, cst_firstname, cst_lastname FROM crm_cust_info
    UNION ALL SELECT 'silver', cst_id::VARCHAR, cst_firstname, cst_lastname FROM customers
),
birthdates AS (
    SELECT 'bronze' AS layer, cid, bdate, regexp_replace(cid, '^NAS', '') AS cleansed
    FROM erp_cust_az12
    UNION ALL SELECT 'silver', cid, bdate::VARCHAR, cid FROM {{silver_customer_extras}}
)
SELECT layer, 'crm_cust_info' AS table_name, key_value,
       if(is_lapsed, NULL, names.cst_firstname) AS cst_firstname,
       if(is_lapsed, NULL, names.cst_lastname) AS cst_lastname,
       NULL::VARCHAR AS bdate
FROM names
LEFT JOIN customers
    ON cst_id = TRY_CAST(regexp_extract(key_value, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT)
UNION ALL
SELECT layer, 'erp_cust_az12', cid, NULL, NULL, if(all_lapsed, NULL, bdate)
FROM birthdates
LEFT JOIN (SELECT number, bool_and(is_lapsed) AS all_lapsed FROM customers GROUP BY number)
    ON number = regexp_replace(upper(trim(cleansed, ' ')), '^(NAS)+', '')
