-- Sales lines with every combination of matching dimension keys. Further columns come last.
WITH lines (
    order_number, product_number, customer_id, order_date, shipping_date, due_date, sales_amount,
    quantity, price
) AS (FROM {{silver_sales}})
SELECT order_number, product_key, customer_key,
       lines.* EXCLUDE (order_number, product_number, customer_id)
FROM lines
LEFT JOIN {{dim_products}} USING (product_number)
LEFT JOIN {{dim_customers}} USING (customer_id)
