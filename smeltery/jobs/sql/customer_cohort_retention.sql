-- Active customers by month of first order and months since.
WITH active AS (
    SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS order_month
    FROM {{sales_flat_table}}
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
cohorts AS (SELECT customer_id, min(order_month) AS cohort_month FROM active GROUP BY ALL),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, order_month)::INTEGER AS months_since,
       count(*) AS active_customers, cohort_size, count(*) / cohort_size AS retention
FROM active JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
