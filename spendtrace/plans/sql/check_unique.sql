SELECT model, column_name, value AS key_value, count(*) AS occurrences
FROM checked_values
WHERE column_name = key_column AND value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
