-- Raw sales dates that are not eight digits within the plausible range.
SELECT column_name, raw_value, count(*) AS row_count
FROM crm_sales_details
UNPIVOT (raw_value FOR column_name IN (sls_order_dt, sls_ship_dt, sls_due_dt))
WHERE NOT (
    regexp_full_match(raw_value, '[0-9]{8} *') AND raw_value[:8] BETWEEN '19000101' AND '20500101'
)
GROUP BY ALL
