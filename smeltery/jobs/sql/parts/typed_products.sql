-- Every row of crm_prd_info, typed, with its whole key and its delivered end date.
SELECT * REPLACE (
    TRY_CAST(regexp_extract(prd_id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS prd_id,
    coalesce(TRY_CAST(regexp_extract(prd_cost, '^ *([+-]?[0-9]+) *$', 1) AS INTEGER), 0)
        AS prd_cost,
    coalesce(
        MAP {'M': 'Mountain', 'R': 'Road', 'S': 'other Sales', 'T': 'Touring'}
            [upper(trim(prd_line, ' '))],
        'n/a'
    ) AS prd_line,
    CASE WHEN regexp_full_match(prd_start_dt, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
          AND trim(prd_start_dt) >= '0001'
         THEN TRY_CAST(trim(prd_start_dt) AS DATE) END AS prd_start_dt,
    CASE WHEN regexp_full_match(prd_end_dt, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
          AND trim(prd_end_dt) >= '0001'
         THEN TRY_CAST(trim(prd_end_dt) AS DATE) END AS prd_end_dt
)
FROM crm_prd_info
