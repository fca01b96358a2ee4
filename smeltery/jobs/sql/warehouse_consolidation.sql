-- The facts of both sites under merged keys, with the attributes that those keys lead to.
WITH branch AS (FROM {{branch_star}}),
main_customers AS (SELECT customer_key, customer_id, country FROM {{dim_customers}}),
main_products AS (SELECT product_key, product_number, cost FROM {{dim_products}}),
customer_map AS (
    SELECT *, coalesce(
        known, (SELECT coalesce(max(customer_key), 0) FROM main_customers)
               + row_number() OVER (PARTITION BY known IS NULL ORDER BY customer_key)
    ) AS merged
    FROM (
        SELECT customer_key, customer_id, country,
               (SELECT min(customer_key) FROM main_customers WHERE customer_id = b.customer_id)
                   AS known
        FROM branch AS b WHERE part = 'dim_customers'
    )
),
product_map AS (
    SELECT *, coalesce(
        known, (SELECT coalesce(max(product_key), 0) FROM main_products)
               + row_number() OVER (PARTITION BY known IS NULL ORDER BY product_key)
    ) AS merged
    FROM (
        SELECT product_key, product_number, cost,
               (SELECT min(product_key) FROM main_products WHERE product_number = b.product_number)
                   AS known
        FROM branch AS b WHERE part = 'dim_products'
    )
),
facts AS (
    SELECT 'main' AS site, * FROM {{fact_sales}}
    UNION ALL
    SELECT 'branch', order_number, product_map.merged, customer_map.merged, order_date,
           shipping_date, due_date, sales_amount, quantity, price
    FROM branch LEFT JOIN customer_map USING (customer_key) LEFT JOIN product_map USING (product_key)
    WHERE part = 'fact_sales'
)
FROM facts
LEFT JOIN (
    FROM main_customers
    UNION ALL SELECT merged, customer_id, country FROM customer_map WHERE known IS NULL
) USING (customer_key)
LEFT JOIN (
    FROM main_products
    UNION ALL SELECT merged, product_number, cost FROM product_map WHERE known IS NULL
) USING (product_key)
