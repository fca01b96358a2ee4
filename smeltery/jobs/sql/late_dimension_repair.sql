-- Lines whose customer is not in the extract, with the key that a delivery gives them, if any.
SELECT COLUMNS('^sls_'), customer_key, first_batch AS resolved_batch
FROM {{silver_sales}} LEFT JOIN {{stable_customer_keys}} ON customer_id = sls_cust_id
WHERE customer_key IS NULL OR first_batch IS NOT NULL
