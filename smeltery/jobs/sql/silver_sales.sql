-- Sales lines with typed dates and repaired figures. Further columns pass through.
SELECT * EXCLUDE (s, q, p) FROM {{repaired_sales}}
