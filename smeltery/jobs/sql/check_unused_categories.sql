-- Raw categories whose id differs from that of every product version.
SELECT id, cat, subcat
FROM erp_px_cat_g1v2
WHERE id != ALL (SELECT cat_id FROM {{silver_products}})
