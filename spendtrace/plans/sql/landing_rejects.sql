SELECT source, landing_id, record_number, reason FROM landed_ad_records WHERE reason IS NOT NULL
UNION ALL SELECT 'meta', page_id, 0, 'bad_response' FROM meta_pages WHERE NOT readable
UNION ALL SELECT 'orders', file_id, record_number, reason FROM export_records
    WHERE reason IS NOT NULL
UNION ALL SELECT 'orders', file_id, 0, 'missing_columns' FROM export_column_contract
    WHERE NOT accepted
