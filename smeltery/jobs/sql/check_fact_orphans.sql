-- Fact rows that lack a dimension row.
SELECT order_number, product_key, customer_key, order_date, shipping_date, due_date, sales_amount,
       quantity, price,
       if(product_key IS NULL, if(customer_key IS NULL, 'both', 'product'), 'customer')
           AS missing_link,
       customer_id, product_number
FROM {{star_rows}}
WHERE customer_key + product_key IS NULL
