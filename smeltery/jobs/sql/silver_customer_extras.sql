-- ERP birth dates and genders under unprefixed customer numbers. Further columns pass through.
SELECT * REPLACE (
    regexp_replace(cid, '^NAS', '') AS cid,
    if(bdate <= DATE '2025-02-01', bdate, NULL) AS bdate,
    coalesce(
        MAP {'M': 'Male', 'MALE': 'Male', 'F': 'Female', 'FEMALE': 'Female'}
            [upper(trim(gen, ' '))],
        'n/a'
    ) AS gen
)
FROM {{typed_birthdates}}
