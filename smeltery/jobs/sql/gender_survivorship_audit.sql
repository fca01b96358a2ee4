-- Customers by the gender that each system gives them.
SELECT cst_gndr AS crm_gender, gen AS erp_gender,
       coalesce(nullif(cst_gndr, 'n/a'), gen, 'n/a') AS gender,
       if(cst_gndr != 'n/a', 'crm', if(gender != 'n/a', 'erp', 'none')) AS winning_source,
       concat(cst_gndr, gen) IN ('MaleFemale', 'FemaleMale') AS is_conflict,
       count(DISTINCT cst_id) AS customer_count
FROM {{silver_customers}} LEFT JOIN {{silver_customer_extras}} ON cid = cst_key
GROUP BY cst_gndr, gen
