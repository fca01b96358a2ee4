-- Days from order to shipping per country and year.
SELECT country, year(order_date)::INTEGER AS order_year,
       count(*) AS line_count,
       avg(delay) AS mean_days,
       list(delay ORDER BY delay)[(count(*) * 50 + 99) // 100] AS median_days,
       list(delay ORDER BY delay)[(count(*) * 95 + 99) // 100] AS p95_days,
       count(*) FILTER (shipping_date > due_date) AS shipped_after_due
FROM (SELECT *, (shipping_date - order_date)::INTEGER AS delay FROM {{sales_flat_table}})
WHERE delay >= 0
GROUP BY ALL
