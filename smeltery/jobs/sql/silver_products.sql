-- Product versions, each ending on the day before the next one of its whole key starts.
SELECT prd_id, translate(whole_key[:5], '-', '_') AS cat_id, whole_key[7:] AS prd_key,
       prd_nm, prd_cost, prd_line, prd_start_dt, lead(prd_start_dt) OVER history - 1 AS prd_end_dt
FROM (SELECT * RENAME (prd_key AS whole_key) FROM {{typed_products}})
WINDOW history AS (
    PARTITION BY whole_key
    ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST, prd_nm NULLS FIRST, prd_cost, prd_line
)
