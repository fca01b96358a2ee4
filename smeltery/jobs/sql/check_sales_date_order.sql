-- Cleansed lines ordered after shipping or after the due date.
SELECT COLUMNS('^sls_') FROM {{judged_sales}} WHERE ordered_late
