-- Sales per month, country and category.
SELECT date_trunc('month', order_date)::DATE AS order_month, country, category,
       count(*) AS line_count,
       count(DISTINCT order_number) AS order_count,
       count(DISTINCT customer_id) AS customer_count,
       coalesce(sum(quantity), 0)::BIGINT AS quantity,
       coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount
FROM {{sales_flat_table}}
GROUP BY ALL
