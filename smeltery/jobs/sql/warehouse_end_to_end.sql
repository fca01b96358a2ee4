-- The star schema of the rows that land from the archived files.
WITH star AS (FROM {{branch_star}})
SELECT f.order_number, f.product_key, f.customer_key, f.order_date, f.shipping_date, f.due_date,
       f.sales_amount, f.quantity, f.price, c.customer_id, c.country, c.gender, p.product_number,
       p.category
FROM star AS f
LEFT JOIN star AS c ON c.part = 'dim_customers' AND c.customer_key = f.customer_key
LEFT JOIN star AS p ON p.part = 'dim_products' AND p.product_key = f.product_key
WHERE f.part = 'fact_sales'
