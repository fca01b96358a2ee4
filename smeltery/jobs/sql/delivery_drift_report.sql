-- Each delivery's share of null or unreadable values per typed column, against the extract's.
WITH customers AS (FROM crm_cust_delta), products AS (FROM crm_prd_delta),
sales AS (FROM crm_sales_delta),
delivered_cells AS (
    FROM (FROM customers UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS('^cst_'))))
    UNION ALL
    FROM (FROM products UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS('^prd_'))))
    UNION ALL
    FROM (FROM sales UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS('^sls_'))))
),
verdicts AS (
    WITH crm_cust_info AS (SELECT COLUMNS('^cst_') FROM customers),
    crm_prd_info AS (SELECT COLUMNS('^prd_') FROM products),
    crm_sales_details AS (SELECT COLUMNS('^sls_') FROM sales)
    SELECT DISTINCT * FROM {{typed_cells}}
),
delivered AS (
    SELECT table_name, verdicts.column_name, batch_no, count(*) AS row_count,
           count(*) FILTER (NOT is_readable) AS faulty_rows
    FROM delivered_cells
    JOIN verdicts ON verdicts.column_name = delivered_cells.column_name
                 AND verdicts.raw_value IS NOT DISTINCT FROM delivered_cells.raw_value
    GROUP BY ALL
),
extracted AS (
    SELECT column_name, count(*) AS extract_rows, count(*) FILTER (NOT is_readable) AS faults
    FROM {{typed_cells}}
    GROUP BY ALL
),
compared AS (
    SELECT *, (faulty_rows + faults) / (row_count + extract_rows) AS pooled
    FROM delivered LEFT JOIN extracted USING (column_name)
)
SELECT table_name, column_name, batch_no, row_count, faulty_rows,
       faulty_rows / row_count AS fault_rate,
       faults / extract_rows AS extract_fault_rate,
       (fault_rate - extract_fault_rate)
           / nullif(sqrt(pooled * (1 - pooled) * (1 / row_count + 1 / extract_rows)), 0) AS z_score,
       coalesce(z_score > 4, false) AS has_drifted
FROM compared
