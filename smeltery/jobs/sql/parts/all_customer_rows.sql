-- The customer extract followed by every delivered customer row.
FROM crm_cust_info
UNION ALL
SELECT * EXCLUDE (change_id, batch_no, received_at) FROM crm_cust_delta
