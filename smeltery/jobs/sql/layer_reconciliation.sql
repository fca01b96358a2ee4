-- Sales rows and amounts per month in each layer.
WITH cleansed AS (
    SELECT date_trunc('month', sls_order_dt)::DATE AS order_month,
           count(*) AS bronze_rows, coalesce(sum(s), 0)::BIGINT AS bronze_amount,
           count(*) AS silver_rows, coalesce(sum(sls_sales), 0)::BIGINT AS silver_amount
    FROM {{repaired_sales}}
    GROUP BY ALL
),
published AS (
    SELECT date_trunc('month', order_date)::DATE AS fact_month,
           count(*) AS gold_rows, coalesce(sum(sales_amount), 0)::BIGINT AS gold_amount,
           coalesce(sum(sales_amount) FILTER (customer_key + product_key IS NOT NULL), 0)::BIGINT
               AS linked_amount
    FROM {{fact_sales}}
    GROUP BY ALL
)
SELECT * EXCLUDE (fact_month)
FROM cleansed JOIN published ON order_month IS NOT DISTINCT FROM fact_month
