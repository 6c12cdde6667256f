-- Every record of the exports with a complete header, with the reason to refuse it.
WITH lines AS (
    SELECT line.file_id, line.exported_at, line.record_number, header.fields AS names,
           [if(field IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan',
                         '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a',
                         'nan', 'null'), NULL, field) FOR field IN line.fields] AS fields
    FROM export_lines AS line
    JOIN export_lines AS header USING (file_id)
    JOIN export_column_contract USING (file_id)
    WHERE accepted AND header.record_number = 0 AND line.record_number > 0
),
texts AS (
    SELECT *, fields[list_position(names, 'revenue')] AS written_revenue,
           regexp_extract(fields[list_position(names, 'order_date')], '^[^T ]*') AS written_day
    FROM lines
)
SELECT file_id, exported_at, record_number,
       fields[list_position(names, 'order_id')] AS order_id,
       fields[list_position(names, 'customer_id')] AS customer_id,
       if(written_day SIMILAR TO '\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}',
          try_strptime(written_day, ['%Y-%m-%d', '%m/%d/%Y'])::DATE::VARCHAR, NULL) AS order_date,
       TRY_CAST(written_revenue AS DOUBLE) AS revenue,
       fields[list_position(names, 'utm_source')] AS utm_source,
       CASE
           WHEN len(fields) > len(names) THEN 'surplus_fields'
           WHEN written_day IS NOT NULL AND order_date IS NULL THEN 'bad_date'
           WHEN written_revenue IS NOT NULL AND isfinite(revenue) IS NOT true THEN 'bad_number'
       END AS reason
FROM texts
