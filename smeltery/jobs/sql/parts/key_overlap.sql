-- How the values k of the tables "lefts" and "rights" overlap.
WITH unmatched AS (FROM lefts ANTI JOIN rights USING (k))
SELECT (SELECT count(DISTINCT k) FROM lefts SEMI JOIN rights USING (k)) AS shared_keys,
       (SELECT count(DISTINCT k) FROM unmatched) AS left_only_keys,
       (SELECT count(DISTINCT k) FROM rights ANTI JOIN lefts USING (k)) AS right_only_keys,
       (SELECT count(k) FROM unmatched) AS left_unmatched_rows,
       (SELECT count(*) - count(k) FROM lefts) AS left_null_rows,
       (SELECT count(*) - count(k) FROM rights) AS right_null_rows
