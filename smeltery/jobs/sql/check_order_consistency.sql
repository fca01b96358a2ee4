-- Orders with more than one customer or more than one order date.
SELECT sls_ord_num, count(*) AS line_count,
       min(sls_cust_id) AS lowest_customer_id, max(sls_cust_id) AS highest_customer_id,
       min(sls_order_dt) AS first_order_date, max(sls_order_dt) AS last_order_date
FROM {{silver_sales}}
WHERE sls_ord_num IS NOT NULL
GROUP BY sls_ord_num
HAVING count(DISTINCT sls_cust_id) > 1 OR count(DISTINCT sls_order_dt) > 1
