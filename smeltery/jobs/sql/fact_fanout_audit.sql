-- Business keys with several dimension rows, and what they add to the fact.
WITH keys (dimension, business_key) AS (
    SELECT 'customer', customer_id::VARCHAR FROM {{dim_customers}}
    UNION ALL SELECT 'product', product_number FROM {{dim_products}}
),
repeated AS (
    SELECT *, count(business_key) AS dimension_rows FROM keys GROUP BY ALL HAVING dimension_rows > 1
),
lines (dimension, business_key, amount) AS (
    SELECT 'customer', sls_cust_id::VARCHAR, sls_sales FROM {{silver_sales}}
    UNION ALL SELECT 'product', sls_prd_key, sls_sales FROM {{silver_sales}}
)
SELECT dimension, business_key, dimension_rows,
       count(lines.business_key) AS line_count,
       line_count * (dimension_rows - 1) AS extra_rows,
       coalesce(sum(amount), 0)::BIGINT * (dimension_rows - 1) AS extra_amount
FROM repeated LEFT JOIN lines USING (dimension, business_key)
GROUP BY dimension, business_key, dimension_rows
