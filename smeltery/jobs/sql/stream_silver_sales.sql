-- Each delivered sales change once.
SELECT * EXCLUDE (batch_no) FROM {{sales_changes}}
