-- Cleansed sales lines with the outcome of each row-level rule.
SELECT *,
       sls_order_dt IS NULL OR sls_ship_dt IS NULL OR sls_due_dt IS NULL AS lacks_date,
       coalesce(sls_ship_dt < sls_order_dt OR sls_due_dt < sls_order_dt, false) AS ordered_late,
       NOT coalesce(
           least(sls_sales, sls_quantity, sls_price) > 0
           AND sls_sales = sls_quantity::BIGINT * sls_price,
           false
       ) AS bad_amount
FROM {{silver_sales}}
