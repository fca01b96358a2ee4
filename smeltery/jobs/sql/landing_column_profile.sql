-- Counts and extremes of the raw text in each feed column, also where a table has no rows.
WITH feed_columns AS (
    SELECT table_name, column_name
    FROM information_schema.columns
    WHERE table_name IN (
        'crm_cust_info', 'crm_prd_info', 'crm_sales_details',
        'erp_cust_az12', 'erp_loc_a101', 'erp_px_cat_g1v2'
    )
)
SELECT table_name, column_name,
       count(cells.column_name) AS row_count,
       row_count - count(raw_value) AS null_count,
       count(*) FILTER (trim(raw_value, ' ') = '') AS blank_count,
       count(*) FILTER (trim(raw_value, ' ') != raw_value) AS untrimmed_count,
       count(DISTINCT raw_value) AS distinct_count,
       max(length(raw_value))::INTEGER AS max_length,
       min(raw_value) AS min_value,
       max(raw_value) AS max_value
FROM feed_columns LEFT JOIN {{bronze_cells}} AS cells USING (table_name, column_name)
GROUP BY table_name, column_name
