-- The default question: sales per year, country and category.
SELECT year(order_date)::INTEGER AS order_year, country, category, count(*) AS line_count,
       sum(quantity)::BIGINT AS quantity, sum(sales_amount)::BIGINT AS sales_amount
FROM {{sales_flat_table}}
GROUP BY ALL
