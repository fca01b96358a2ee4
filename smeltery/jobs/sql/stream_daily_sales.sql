-- Daily totals of the last received line of each order and product.
WITH counting AS (
    FROM {{sales_changes}}
    WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY sls_ord_num, sls_prd_key ORDER BY received_at DESC, change_id DESC
    )
)
SELECT sls_order_dt AS order_date, count(*) AS line_count,
       coalesce(sum(sls_sales), 0)::BIGINT AS sales_amount,
       count(*) FILTER (received_at::DATE > sls_order_dt) AS late_lines
FROM counting
GROUP BY ALL
