-- Customer ids numbered by the delivery that first brings them, the extract first.
WITH extracted AS (SELECT DISTINCT cst_id FROM {{typed_customers}}),
delivered AS (WITH crm_cust_info AS (FROM crm_cust_delta) FROM {{typed_customers}}),
ids (customer_id, first_batch) AS (
    SELECT cst_id, min(batch_no) FROM delivered ANTI JOIN extracted USING (cst_id) GROUP BY ALL
    UNION ALL
    SELECT cst_id, NULL FROM extracted
)
SELECT customer_id,
       row_number() OVER (ORDER BY first_batch NULLS FIRST, customer_id) AS customer_key,
       first_batch
FROM ids
WHERE customer_id IS NOT NULL
