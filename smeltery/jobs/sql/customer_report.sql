-- Every customer's purchases and rank by revenue.
WITH totals AS (
    SELECT customer_id,
           count(DISTINCT order_number) AS order_count,
           count(DISTINCT product_number) AS product_count,
           coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount,
           min(order_date) FILTER (order_date <= DATE '2025-02-01') AS first_order_date,
           max(order_date) FILTER (order_date <= DATE '2025-02-01') AS last_order_date
    FROM (SELECT DISTINCT customer_id FROM {{dim_customers}})
    LEFT JOIN {{sales_flat_table}} USING (customer_id)
    GROUP BY ALL
)
SELECT *,
       (DATE '2025-02-01' - last_order_date)::INTEGER AS recency_days,
       sales_amount / nullif(order_count, 0) AS average_order_value,
       rank() OVER (ORDER BY sales_amount DESC) AS sales_rank
FROM totals
