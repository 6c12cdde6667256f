-- Every non-empty line of every export as a list of fields. The header is number 0.
WITH files AS (
    SELECT file_id, exported_at,
           regexp_extract_all(ltrim(content, chr(65279)), '(?:"[^"]*"|[^"\r\n])+') AS lines
    FROM order_export_files
),
numbered AS (
    SELECT file_id, exported_at, (generate_subscripts(lines, 1) - 1)::INTEGER AS record_number,
           unnest(lines) AS line
    FROM files
)
SELECT file_id, exported_at, record_number,
       [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(',' || line, ',((?:"[^"]*")+|[^,]*)', 1)] AS fields
FROM numbered
