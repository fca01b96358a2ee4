-- The latest delivered row of each customer, with counts over all their rows.
WITH crm_cust_info AS (FROM crm_cust_delta),
seen AS (
    SELECT cst_id, count(*) AS rows_seen, max(received_at) AS last_received_at
    FROM {{typed_customers}}
    GROUP BY ALL
)
SELECT * EXCLUDE (change_id, batch_no, received_at)
FROM {{silver_customers}} JOIN seen USING (cst_id)
