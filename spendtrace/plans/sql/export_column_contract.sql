WITH headers AS (
    SELECT files.file_id, coalesce(fields, []) AS names,
           ['order_id', 'customer_id', 'order_date', 'revenue', 'utm_source'] AS required
    FROM order_export_files AS files
    LEFT JOIN export_lines ON files.file_id = export_lines.file_id AND record_number = 0
),
compared AS (
    SELECT file_id, [n FOR n IN required IF NOT list_contains(names, n)] AS missing,
           list_distinct([n FOR n IN names IF n <> '' AND NOT list_contains(required, n)]) AS extra
    FROM headers
)
SELECT file_id, coalesce(array_to_string(list_sort(missing), ','), '') AS missing_columns,
       coalesce(array_to_string(list_sort(extra), ','), '') AS extra_columns,
       len(missing) = 0 AS accepted
FROM compared
