-- The raw product rows that are left when each id's last delivered row replaces the extract's.
WITH winners AS (
    SELECT * EXCLUDE (change_id, batch_no, received_at),
           TRY_CAST(regexp_extract(prd_id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS id
    FROM crm_prd_delta
    WHERE id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY id ORDER BY batch_no DESC, received_at DESC, change_id DESC
    )
)
SELECT * EXCLUDE (id) FROM winners
UNION ALL
FROM crm_prd_info AS extracted
ANTI JOIN winners
    ON id = TRY_CAST(regexp_extract(extracted.prd_id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT)
