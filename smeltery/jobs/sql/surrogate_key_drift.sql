-- Customers whose first key differs once the delta's rows are part of the dimension.
WITH delivered AS (FROM {{all_customer_rows}}),
old_rows AS (FROM {{dim_customers}}),
new_rows AS (WITH crm_cust_info AS (FROM delivered) FROM {{dim_customers}})
SELECT customer_id, old_key, new_key, if(old_key IS NULL, 'added', 'shifted') AS change_type,
       (SELECT holder.customer_id FROM new_rows AS holder WHERE holder.customer_key = old_key)
           AS old_key_now_customer_id
FROM (SELECT customer_id, min(customer_key) AS new_key FROM new_rows GROUP BY ALL)
LEFT JOIN (SELECT customer_id, min(customer_key) AS old_key FROM old_rows GROUP BY ALL)
    USING (customer_id)
WHERE old_key IS DISTINCT FROM new_key
