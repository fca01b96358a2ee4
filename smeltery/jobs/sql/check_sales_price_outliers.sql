-- Lines priced above three times, or below a third of, their product's commonest price that year.
WITH lines AS (
    SELECT *, year(sls_order_dt) AS order_year FROM {{silver_sales}} WHERE sls_price > 0
),
usual AS (
    SELECT sls_prd_key, order_year, sls_price AS usual_price
    FROM lines
    GROUP BY sls_prd_key, order_year, sls_price
    HAVING count(*) >= 3
    QUALIFY row_number() OVER (
        PARTITION BY sls_prd_key, order_year ORDER BY count(*) DESC, sls_price
    ) = 1
)
SELECT * EXCLUDE (order_year)
FROM lines JOIN usual USING (sls_prd_key, order_year)
WHERE sls_price > 3 * usual_price::BIGINT OR usual_price > 3 * sls_price::BIGINT
