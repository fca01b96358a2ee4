-- Each file's header and reject count, and whether they admit it.
SELECT feed, file_name,
       bool_or(
           line_no = 1
           AND translate(line, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               IN (header, chr(65279) || header)
       ) AS header_ok,
       count(*) FILTER (is_data) AS data_lines,
       count(*) FILTER (is_data AND NOT lands) AS rejected_lines,
       header_ok AND rejected_lines <= 10 AS accepted
FROM {{split_lines}}
GROUP BY feed, file_name
