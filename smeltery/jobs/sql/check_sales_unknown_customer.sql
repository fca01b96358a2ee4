-- Raw lines whose customer id differs from every cleansed customer.
FROM crm_sales_details
WHERE TRY_CAST(regexp_extract(sls_cust_id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT)
      != ALL (SELECT cst_id FROM {{silver_customers}})
