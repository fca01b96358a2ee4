-- Each line with the best of the product versions that are valid on its order date.
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_sales, sls_quantity,
       prd_id, prd_start_dt, prd_cost, sls_sales - sls_quantity::BIGINT * prd_cost AS margin
FROM (SELECT *, row_number() OVER () AS line_no FROM {{silver_sales}})
LEFT JOIN {{silver_products}}
       ON prd_key = sls_prd_key
      AND sls_order_dt BETWEEN prd_start_dt AND coalesce(prd_end_dt, DATE '9999-12-31')
QUALIFY 1 = row_number() OVER (
    PARTITION BY line_no ORDER BY prd_start_dt DESC, prd_id DESC NULLS LAST, prd_cost DESC
)
