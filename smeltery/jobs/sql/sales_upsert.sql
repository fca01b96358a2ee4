-- The extract's lines, with the last delivered line of each order and product swapped in.
WITH winners AS (
    SELECT COLUMNS('^sls_'), change_id
    FROM {{sales_changes}}
    WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY sls_ord_num, sls_prd_key
        ORDER BY batch_no DESC, received_at DESC, change_id DESC
    )
)
FROM winners
UNION ALL
SELECT *, NULL FROM {{silver_sales}} ANTI JOIN winners USING (sls_ord_num, sls_prd_key)
