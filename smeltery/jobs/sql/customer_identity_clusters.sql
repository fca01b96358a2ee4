-- Clusters of customer ids under shared customer numbers.
WITH links AS MATERIALIZED (FROM {{number_links}})
SELECT *, count(*) OVER (PARTITION BY master_id) AS cluster_size FROM {{masters}}
