-- Deliveries and faulty changes per hour of arrival.
WITH crm_sales_details AS (FROM crm_sales_delta)
SELECT date_trunc('hour', received_at) AS window_start,
       count(*) AS delivered_rows,
       count(DISTINCT change_id) AS line_count,
       count(DISTINCT change_id) FILTER (lacks_date) AS bad_date_lines,
       count(DISTINCT change_id) FILTER (ordered_late) AS date_order_lines,
       count(DISTINCT change_id) FILTER (bad_amount) AS bad_amount_lines
FROM {{judged_sales}}
GROUP BY ALL
