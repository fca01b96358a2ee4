-- The three tables of the star schema of the archived files, one below the other.
WITH landed AS (FROM {{load_bronze}}),
crm_cust_info (
    cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date
) AS (
    SELECT COLUMNS('field_[1-7]') FROM landed WHERE feed = 'crm_cust_info'
),
crm_prd_info (
    prd_id, prd_key, prd_nm, prd_cost, prd_line, prd_start_dt, prd_end_dt
) AS (
    SELECT COLUMNS('field_[1-7]') FROM landed WHERE feed = 'crm_prd_info'
),
crm_sales_details (
    sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales,
    sls_quantity, sls_price
) AS (
    SELECT COLUMNS('field_[1-9]') FROM landed WHERE feed = 'crm_sales_details'
),
erp_cust_az12 (cid, bdate, gen) AS (
    SELECT COLUMNS('field_[1-3]') FROM landed WHERE feed = 'erp_cust_az12'
),
erp_loc_a101 (cid, cntry) AS (
    SELECT COLUMNS('field_[1-2]') FROM landed WHERE feed = 'erp_loc_a101'
),
erp_px_cat_g1v2 (id, cat, subcat, maintenance) AS (
    SELECT COLUMNS('field_[1-4]') FROM landed WHERE feed = 'erp_px_cat_g1v2'
)
SELECT 'dim_customers' AS part, * FROM {{dim_customers}}
UNION ALL BY NAME SELECT 'dim_products' AS part, * FROM {{dim_products}}
UNION ALL BY NAME SELECT 'fact_sales' AS part, * FROM {{fact_sales}}
