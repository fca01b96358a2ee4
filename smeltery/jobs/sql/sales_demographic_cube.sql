-- Sales for every subset of four customer attributes.
SELECT grouping(country, gender, marital_status, birth_decade)::INTEGER AS rolled_up,
       country, gender, marital_status, birth_decade,
       count(*) AS line_count,
       count(DISTINCT customer_id) AS customer_count,
       coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount
FROM (SELECT *, (year(birthdate) // 10 * 10)::INTEGER AS birth_decade FROM {{sales_flat_table}})
GROUP BY CUBE (country, gender, marital_status, birth_decade)
HAVING line_count > 0
