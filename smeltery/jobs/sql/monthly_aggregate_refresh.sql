-- Totals per month and product after all sales deliveries.
SELECT date_trunc('month', sls_order_dt)::DATE AS order_month, sls_prd_key AS product_number,
       count(*) AS line_count,
       coalesce(sum(sls_quantity), 0)::BIGINT AS quantity,
       coalesce(sum(sls_sales), 0)::BIGINT AS sales_amount
FROM {{sales_upsert}}
GROUP BY ALL
