-- Standard countries under undashed customer numbers. Further columns pass through.
WITH countries (code, spellings) AS (
    VALUES ('DE', ['DE', 'GERMANY']),
           ('USA', ['US', 'USA', 'UNITED STATES']),
           ('AU', ['AU', 'AUSTRALIA']),
           ('UK', ['UK', 'UNITED KINGDOM']),
           ('CN', ['CN', 'CANADA']),
           ('FR', ['FR', 'FRANCE'])
)
SELECT located.* REPLACE (
    translate(cid, '-', '') AS cid,
    coalesce(code, nullif(trim(cntry, ' '), ''), 'n/a') AS cntry
)
FROM erp_loc_a101 AS located
LEFT JOIN (SELECT code, unnest(spellings) AS spelling FROM countries)
       ON spelling = upper(trim(cntry, ' '))
