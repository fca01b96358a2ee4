-- One row per run of unchanged customer attributes.
WITH delivered AS (FROM {{all_customer_rows}}),
daily AS (
    SELECT *, [cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr] AS state
    FROM (WITH crm_cust_info AS (FROM delivered) FROM {{typed_customers}})
    WHERE cst_id IS NOT NULL AND cst_create_date IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY cst_id, cst_create_date
        ORDER BY cst_key NULLS LAST, cst_firstname NULLS LAST, cst_lastname NULLS LAST,
                 cst_marital_status, cst_gndr
    )
),
openings AS (
    FROM daily
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY cst_id ORDER BY cst_create_date)
)
SELECT cst_id, (row_number() OVER history)::INTEGER AS version_no,
       cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr,
       cst_create_date AS valid_from, lead(cst_create_date) OVER history - 1 AS valid_to,
       valid_to IS NULL AS is_current
FROM openings
WINDOW history AS (PARTITION BY cst_id ORDER BY cst_create_date)
