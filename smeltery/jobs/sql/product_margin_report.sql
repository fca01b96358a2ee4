-- Yearly revenue and margin per product.
WITH yearly AS (
    SELECT sls_prd_key AS product_number, year(sls_order_dt)::INTEGER AS order_year,
           count(*) AS line_count,
           coalesce(sum(sls_sales), 0)::BIGINT AS sales_amount,
           count(margin) AS costed_lines,
           coalesce(sum(sls_sales) FILTER (margin IS NOT NULL), 0)::BIGINT AS costed_amount,
           coalesce(sum(margin), 0)::BIGINT AS margin
    FROM {{fact_sales_as_of}}
    WHERE sls_prd_key IS NOT NULL AND sls_order_dt IS NOT NULL
    GROUP BY ALL
)
SELECT *, margin / nullif(costed_amount, 0) AS margin_rate FROM yearly
