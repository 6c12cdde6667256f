-- amounts: amount
SELECT * EXCLUDE (value, key_column) FROM checked_values WHERE value IS NULL
