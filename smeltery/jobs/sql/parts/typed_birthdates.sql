-- Every row of erp_cust_az12 with its birth date typed and nothing else changed.
SELECT * REPLACE (
    CASE WHEN regexp_full_match(bdate, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *')
          AND trim(bdate) >= '0001'
         THEN TRY_CAST(trim(bdate) AS DATE) END AS bdate
)
FROM erp_cust_az12
