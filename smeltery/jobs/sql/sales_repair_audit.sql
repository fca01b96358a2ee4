-- Lines and amounts by what the repairs did to the amount and to the price.
SELECT CASE WHEN s IS NULL THEN if(sls_sales IS NULL, 'missing', 'filled')
            WHEN sls_sales IS NULL THEN 'lost'
            ELSE if(s = sls_sales, 'kept', 'changed')
       END AS sales_action,
       CASE WHEN p IS NULL THEN if(sls_price IS NULL, 'missing', 'filled')
            WHEN sls_price IS NULL THEN 'lost'
            ELSE if(p = sls_price, 'kept', 'changed')
       END AS price_action,
       count(*) AS line_count,
       coalesce(sum(s), 0)::BIGINT AS amount_before,
       coalesce(sum(sls_sales), 0)::BIGINT AS amount_after
FROM {{repaired_sales}}
GROUP BY ALL
