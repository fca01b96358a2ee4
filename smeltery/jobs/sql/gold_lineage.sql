-- Every gold row is built with the lines that it comes from, and these are then counted.
WITH landed AS (
    SELECT feed, fields AS f, {'file_name': file_name, 'line_no': line_no, 'feed': feed} AS line
    FROM {{split_lines}} WHERE lands
),
crm_cust_info (
    cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date, line
) AS (
    SELECT f[1], f[2], f[3], f[4], f[5], f[6], f[7], line FROM landed WHERE feed = 'crm_cust_info'
),
crm_prd_info (prd_id, prd_key, prd_nm, prd_cost, prd_line, prd_start_dt, prd_end_dt, line) AS (
    SELECT f[1], f[2], f[3], f[4], f[5], f[6], f[7], line FROM landed WHERE feed = 'crm_prd_info'
),
customers AS (
    SELECT cst_id, [kept.line, extra.line, place.line] AS lines
    FROM (
        FROM {{typed_customers}}
        WHERE cst_id IS NOT NULL
        QUALIFY 1 = row_number() OVER (
            PARTITION BY cst_id
            ORDER BY cst_create_date DESC NULLS LAST, cst_key NULLS LAST, cst_firstname NULLS LAST,
                     cst_lastname NULLS LAST, cst_marital_status, cst_gndr, line
        )
    ) AS kept
    LEFT JOIN landed AS extra
        ON extra.feed = 'erp_cust_az12' AND regexp_replace(extra.f[1], '^NAS', '') = cst_key
    LEFT JOIN landed AS place
        ON place.feed = 'erp_loc_a101' AND replace(place.f[1], '-', '') = cst_key
),
products AS (
    SELECT prd_key[7:] AS number, [latest.line, category.line] AS lines
    FROM (
        FROM {{typed_products}}
        QUALIFY lead(prd_start_dt) OVER (
            PARTITION BY prd_key
            ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST, prd_nm NULLS FIRST, prd_cost,
                     prd_line, line
        ) IS NULL
    ) AS latest
    LEFT JOIN landed AS category
        ON category.feed = 'erp_px_cat_g1v2' AND category.f[1] = translate(prd_key[:5], '-', '_')
),
gold_rows (view_name, business_key, line) AS (
    SELECT 'dim_customers', cst_id::VARCHAR, unnest(lines) FROM customers
    UNION ALL
    SELECT 'dim_products', number, unnest(lines) FROM products
    UNION ALL
    SELECT 'fact_sales', f[1], line
    FROM landed
    LEFT JOIN products ON number = f[2]
    LEFT JOIN customers ON cst_id = TRY_CAST(regexp_extract(f[3], '^ *([+-]?[0-9]+) *$', 1) AS BIGINT)
    WHERE feed = 'crm_sales_details'
)
SELECT view_name, business_key, line.feed, line.file_name, line.line_no, count(*) AS gold_rows
FROM gold_rows
WHERE line IS NOT NULL
GROUP BY ALL
