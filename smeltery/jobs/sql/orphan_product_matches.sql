-- Sold product numbers that no current product has, with the products that are spelt alike.
WITH numbers AS (SELECT DISTINCT product_number FROM {{dim_products}}),
orphans AS (
    SELECT sls_prd_key, count(*) AS line_count, coalesce(sum(sls_sales), 0)::BIGINT AS sales_amount
    FROM {{silver_sales}} ANTI JOIN numbers ON product_number = sls_prd_key
    WHERE sls_prd_key IS NOT NULL
    GROUP BY ALL
)
SELECT sls_prd_key, line_count, sales_amount, count(product_number) AS candidate_count,
       if(candidate_count = 1, min(product_number), NULL) AS suggested_product_number
FROM orphans
LEFT JOIN numbers
    ON translate(trim(sls_prd_key, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
     = translate(
           trim(product_number, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
       )
GROUP BY sls_prd_key, line_count, sales_amount
