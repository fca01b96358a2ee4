-- Monthly sales per product line beside those of a year before.
WITH monthly AS (
    SELECT product_line, date_trunc('month', order_date)::DATE AS order_month,
           coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount
    FROM {{sales_flat_table}}
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT later.*,
       (sum(later.sales_amount) OVER so_far)::BIGINT AS running_amount,
       earlier.sales_amount AS prior_year_amount,
       (later.sales_amount - prior_year_amount) / nullif(prior_year_amount, 0) AS growth
FROM monthly AS later
LEFT JOIN monthly AS earlier
       ON earlier.product_line IS NOT DISTINCT FROM later.product_line
      AND earlier.order_month + INTERVAL 1 YEAR = later.order_month
WINDOW so_far AS (PARTITION BY later.product_line ORDER BY later.order_month)
