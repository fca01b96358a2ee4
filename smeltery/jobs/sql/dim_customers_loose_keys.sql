-- The customer dimension with numbers matched regardless of ASCII case and trailing spaces.
WITH letters (small, capital) AS (
    VALUES ('abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
),
capitalized AS (
    SELECT translate(cid, small, capital) AS cid, bdate, gen FROM erp_cust_az12, letters
),
extras AS (
    WITH erp_cust_az12 AS (FROM capitalized)
    SELECT rtrim(cid, ' ') AS loose, bdate, gen FROM {{silver_customer_extras}}
),
locations AS (
    SELECT translate(rtrim(cid, ' '), small, capital) AS loose, cntry
    FROM {{silver_locations}}, letters
),
customers AS (
    SELECT *, translate(rtrim(cst_key, ' '), small, capital) AS loose
    FROM {{silver_customers}}, letters
),
combined AS (FROM customers LEFT JOIN extras USING (loose) LEFT JOIN locations USING (loose))
FROM {{numbered_customers}}
