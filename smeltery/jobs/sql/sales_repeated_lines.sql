-- Pairs of order and product with more than one line.
WITH lines AS (FROM {{silver_sales}}),
all_lines AS (
    SELECT sls_ord_num, sls_prd_key, count(*) AS line_count,
           coalesce(sum(sls_sales), 0)::BIGINT AS total_amount
    FROM lines
    GROUP BY ALL
),
different_lines AS (
    SELECT sls_ord_num, sls_prd_key, count(*) AS distinct_lines,
           coalesce(sum(sls_sales), 0)::BIGINT AS distinct_amount
    FROM (SELECT DISTINCT * FROM lines)
    GROUP BY ALL
)
SELECT sls_ord_num, sls_prd_key, line_count, distinct_lines, total_amount,
       total_amount - distinct_amount AS copied_amount
FROM all_lines JOIN different_lines USING (sls_ord_num, sls_prd_key)
WHERE line_count > 1
