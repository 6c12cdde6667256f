-- amounts: revenue
SELECT file_id, if(accepted, 'loaded', 'rejected') AS status,
       count(record_number) - count(reason) AS loaded_records, count(reason) AS rejected_records,
       coalesce(sum(if(reason IS NULL, revenue, NULL)::DECIMAL(38, 6)), 0) AS revenue,
       min(order_date::DATE) FILTER (reason IS NULL) AS first_day,
       max(order_date::DATE) FILTER (reason IS NULL) AS last_day
FROM export_column_contract LEFT JOIN export_records USING (file_id)
GROUP BY file_id, accepted
