-- Cleansed customer rows that lack an id or lose to another row.
SELECT *,
       if(cst_id IS NULL, NULL, first_value(cst_create_date) OVER best) AS kept_create_date,
       CASE WHEN cst_id IS NULL THEN 'no_id'
            WHEN cst_create_date IS NOT DISTINCT FROM kept_create_date THEN 'tie'
            ELSE 'older'
       END AS reason
FROM {{typed_customers}}
WINDOW best AS (
    PARTITION BY cst_id
    ORDER BY cst_create_date DESC NULLS LAST,
             cst_key NULLS LAST, cst_firstname NULLS LAST, cst_lastname NULLS LAST,
             cst_marital_status, cst_gndr
)
QUALIFY cst_id IS NULL OR row_number() OVER best > 1
