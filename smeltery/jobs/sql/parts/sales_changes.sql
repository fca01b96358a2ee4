-- Each delivered sales change once, cleansed, with its delivery columns.
WITH crm_sales_details AS (SELECT DISTINCT * FROM crm_sales_delta)
FROM {{silver_sales}}
