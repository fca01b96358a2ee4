-- Every fact row with the attributes of its customer and product.
SELECT order_number, order_date, shipping_date, due_date, sales_amount, quantity, price,
       customer_id, first_name, last_name, country, marital_status, gender, birthdate,
       product_number, product_name, category, subcategory, product_line, cost
FROM {{star_rows}}
