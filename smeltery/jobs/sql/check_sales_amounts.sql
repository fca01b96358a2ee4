-- What a second repair would make of the figures that still break the amount rule.
WITH broken AS (
    SELECT sls_sales::BIGINT AS s, sls_quantity AS q, sls_price::BIGINT AS p,
           TRY_CAST(q * abs(p) AS INTEGER) AS expected
    FROM {{judged_sales}}
    WHERE bad_amount
)
SELECT if(s > 0, coalesce(expected, s), expected)::INTEGER AS proposed_sales,
       q AS quantity,
       TRY_CAST(if(p != 0, abs(p), s // nullif(q, 0)) AS INTEGER) AS proposed_price,
       count(*) AS line_count
FROM broken
GROUP BY ALL
