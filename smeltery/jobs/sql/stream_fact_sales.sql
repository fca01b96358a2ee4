-- The fact rows of each delivered sales change.
WITH crm_sales_details AS (SELECT DISTINCT COLUMNS('^sls_'), change_id FROM crm_sales_delta)
SELECT change_id, * EXCLUDE (change_id) FROM {{fact_sales}}
