-- Product versions that end before they start.
SELECT layer, prd_id, prd_key, prd_start_dt, prd_end_dt
FROM (
    SELECT 'bronze' AS layer, * FROM {{typed_products}}
    UNION ALL BY NAME
    SELECT 'silver' AS layer, * FROM {{silver_products}}
)
WHERE prd_start_dt > prd_end_dt
