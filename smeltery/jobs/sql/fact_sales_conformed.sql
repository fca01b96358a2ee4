-- Each sales line once, keyed by the rank of its business keys among all that any table names.
WITH lines AS (FROM {{silver_sales}}),
customers AS (
    SELECT sls_cust_id, row_number() OVER (ORDER BY sls_cust_id) AS customer_key
    FROM (SELECT sls_cust_id FROM lines UNION SELECT cst_id FROM {{silver_customers}})
    WHERE sls_cust_id IS NOT NULL
),
products AS (
    SELECT sls_prd_key, row_number() OVER (ORDER BY sls_prd_key) AS product_key
    FROM (SELECT sls_prd_key FROM lines UNION SELECT product_number FROM {{dim_products}})
    WHERE sls_prd_key IS NOT NULL
)
SELECT sls_ord_num AS order_number, coalesce(product_key, 0) AS product_key,
       coalesce(customer_key, 0) AS customer_key, sls_order_dt AS order_date,
       sls_ship_dt AS shipping_date, sls_due_dt AS due_date, sls_sales AS sales_amount,
       sls_quantity AS quantity, sls_price AS price
FROM lines
LEFT JOIN products USING (sls_prd_key)
LEFT JOIN customers USING (sls_cust_id)
