-- The archived lines of known feeds, split at every comma.
WITH headers (feed, header) AS (
    VALUES ('crm_cust_info',
            'cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date'),
           ('crm_prd_info',
            'prd_id,prd_key,prd_nm,prd_cost,prd_line,prd_start_dt,prd_end_dt'),
           ('crm_sales_details',
            'sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,'
            || 'sls_due_dt,sls_sales,sls_quantity,sls_price'),
           ('erp_cust_az12', 'cid,bdate,gen'),
           ('erp_loc_a101', 'cid,cntry'),
           ('erp_px_cat_g1v2', 'id,cat,subcat,maintenance')
)
SELECT feed, file_name, line_no, header,
       regexp_replace(raw_line, '\r$', '') AS line,
       line_no != 1 AND trim(line, ' ') != '' AS is_data,
       list_transform(string_split(line, ','), lambda field: nullif(field, '')) AS fields,
       len(fields)::INTEGER AS field_count,
       len(string_split(header, ','))::INTEGER AS expected_count,
       is_data AND field_count = expected_count AS lands
FROM feed_lines JOIN headers USING (feed)
