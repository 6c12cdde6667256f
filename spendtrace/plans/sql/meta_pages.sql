-- Each landed page, whether it can be read, and its records.
WITH decoded AS (SELECT *, if(json_valid(body), body, NULL)::JSON AS page FROM meta_insight_pages),
listed AS (SELECT *, json_extract(page, '$.data[*]') AS records FROM decoded)
SELECT page_id, fetched_at AT TIME ZONE 'UTC' AS fetched_at, records,
       coalesce(
           http_status = 200 AND json_type(page) = 'OBJECT'
           AND coalesce(json_type(page, '$.data'), 'NULL') IN ('NULL', 'ARRAY')
           AND len([r FOR r IN records IF json_type(r) IS DISTINCT FROM 'OBJECT']) = 0,
           false
       ) AS readable
FROM listed
