-- Every row of crm_cust_info, cleansed. Further columns pass through.
SELECT * REPLACE (
    TRY_CAST(regexp_extract(cst_id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS cst_id,
    trim(cst_firstname, ' ') AS cst_firstname,
    trim(cst_lastname, ' ') AS cst_lastname,
    coalesce(MAP {'S': 'Single', 'M': 'Married'}[upper(trim(cst_marital_status, ' '))], 'n/a')
        AS cst_marital_status,
    coalesce(MAP {'F': 'Female', 'M': 'Male'}[upper(trim(cst_gndr, ' '))], 'n/a') AS cst_gndr,
    CASE WHEN regexp_full_match(cst_create_date, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
          AND trim(cst_create_date) >= '0001'
         THEN TRY_CAST(trim(cst_create_date) AS DATE) END AS cst_create_date
)
FROM crm_cust_info
