-- Every flat sales row beside every day on which it is open.
SELECT snapshot_date, category,
       count(*) AS open_lines,
       count(DISTINCT order_number) AS open_orders,
       coalesce(sum(sales_amount), 0)::BIGINT AS open_amount,
       count(*) FILTER (due_date < snapshot_date) AS past_due_lines
FROM {{sales_flat_table}}
JOIN (
    SELECT day::DATE AS snapshot_date
    FROM generate_series(DATE '2021-01-01', DATE '2025-02-01', INTERVAL 1 DAY) AS days (day)
) ON order_date <= snapshot_date AND snapshot_date < shipping_date
GROUP BY ALL
