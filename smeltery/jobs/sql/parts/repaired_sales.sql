-- Every row of crm_sales_details, cleansed, with the figures as delivered in s, q and p.
WITH figures AS (
    SELECT *,
        TRY_CAST(regexp_extract(sls_sales, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER)::BIGINT AS s,
        TRY_CAST(regexp_extract(sls_quantity, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER)::BIGINT AS q,
        TRY_CAST(regexp_extract(sls_price, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER)::BIGINT AS p,
        TRY_CAST(q * abs(p) AS INTEGER) AS expected
    FROM crm_sales_details
)
SELECT * EXCLUDE (expected) REPLACE (
    TRY_CAST(regexp_extract(sls_cust_id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS sls_cust_id,
    CASE WHEN regexp_full_match(sls_order_dt, '[0-9]{8} *') AND sls_order_dt >= '0001'
         THEN try_strptime(trim(sls_order_dt), '%Y%m%d')::DATE END AS sls_order_dt,
    CASE WHEN regexp_full_match(sls_ship_dt, '[0-9]{8} *') AND sls_ship_dt >= '0001'
         THEN try_strptime(trim(sls_ship_dt), '%Y%m%d')::DATE END AS sls_ship_dt,
    CASE WHEN regexp_full_match(sls_due_dt, '[0-9]{8} *') AND sls_due_dt >= '0001'
         THEN try_strptime(trim(sls_due_dt), '%Y%m%d')::DATE END AS sls_due_dt,
    if(sls_sales IS NULL OR s <= 0 OR s != expected, expected, s)::INTEGER AS sls_sales,
    q::INTEGER AS sls_quantity,
    TRY_CAST(if(sls_price IS NULL OR p = 0, s // nullif(q, 0), abs(p)) AS INTEGER) AS sls_price
)
FROM figures
