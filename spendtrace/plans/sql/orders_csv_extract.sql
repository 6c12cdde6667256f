SELECT * EXCLUDE (exported_at, record_number, reason) FROM export_records WHERE reason IS NULL
