-- Pairs of known products that share three orders or more.
WITH items AS (
    SELECT DISTINCT sls_ord_num AS basket, sls_prd_key AS product
    FROM {{silver_sales}} SEMI JOIN {{silver_products}} ON prd_key = sls_prd_key
    WHERE sls_ord_num IS NOT NULL
),
counted AS (SELECT *, count(*) OVER (PARTITION BY product) AS orders FROM items)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS pair_orders,
       a.orders AS orders_a, b.orders AS orders_b,
       count(*) * (SELECT count(DISTINCT basket) FROM items) / (a.orders * b.orders) AS lift
FROM counted AS a JOIN counted AS b ON a.basket = b.basket AND a.product < b.product
GROUP BY a.product, b.product, a.orders, b.orders
HAVING pair_orders >= 3
