-- Birth dates outside the plausible range.
SELECT *, if(bdate < DATE '1925-01-01', 'too_old', 'future') AS reason
FROM (
    SELECT 'bronze' AS layer, cid, bdate FROM {{typed_birthdates}}
    UNION ALL SELECT 'silver', cid, bdate FROM {{silver_customer_extras}}
)
WHERE bdate NOT BETWEEN DATE '1925-01-01' AND DATE '2025-02-01'
