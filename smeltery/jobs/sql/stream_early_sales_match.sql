-- How long each sale of a customer outside the extract waited for the customer's first row.
WITH arrivals AS (
    WITH crm_cust_info AS (FROM crm_cust_delta)
    SELECT cst_id AS sls_cust_id, min(received_at) AS arrived_at
    FROM {{typed_customers}}
    GROUP BY ALL
)
SELECT change_id, sls_cust_id AS customer_id, received_at,
       CASE WHEN arrived_at <= received_at THEN 'known'
            WHEN arrived_at <= received_at + INTERVAL 48 HOUR THEN 'waited'
            ELSE 'expired'
       END AS status,
       if(status = 'expired', NULL, greatest(epoch_us(arrived_at) - epoch_us(received_at), 0))
           // 1000000 AS wait_s
FROM {{sales_changes}}
ANTI JOIN {{silver_customers}} ON cst_id = sls_cust_id
LEFT JOIN arrivals USING (sls_cust_id)
WHERE sls_cust_id IS NOT NULL
