-- Customers with every combination of their ERP rows, numbered.
WITH combined AS (
    SELECT *
    FROM {{silver_customers}}
    LEFT JOIN (SELECT cid AS cst_key, bdate, gen FROM {{silver_customer_extras}}) USING (cst_key)
    LEFT JOIN (SELECT cid AS cst_key, cntry FROM {{silver_locations}}) USING (cst_key)
)
FROM {{numbered_customers}}
