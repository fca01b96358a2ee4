-- Categories with trimmed texts.
SELECT id, trim(COLUMNS(* EXCLUDE (id)), ' ') FROM erp_px_cat_g1v2
