-- Cleansed product versions without a usable cost.
FROM {{silver_products}} WHERE coalesce(prd_cost, -1) < 0
