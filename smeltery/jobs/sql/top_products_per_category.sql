-- The ten products with the highest sales in each year and category.
WITH yearly AS (
    SELECT year(order_date)::INTEGER AS order_year, category, product_number,
           coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount
    FROM {{sales_flat_table}}
    WHERE order_date IS NOT NULL AND product_number IS NOT NULL
    GROUP BY ALL
)
SELECT order_year, category, (row_number() OVER best)::INTEGER AS sales_rank, product_number,
       sales_amount
FROM yearly
WINDOW best AS (PARTITION BY order_year, category ORDER BY sales_amount DESC, product_number)
QUALIFY sales_rank <= 10
