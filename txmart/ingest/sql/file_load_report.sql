SELECT file_name,
    if(contains(lower(file_name), 'user_registrations'), 'raw_user_registrations', 'raw_transactions_batch')
        AS target_table,
    if(count(line_no) = 0, 'skipped', 'success') AS status,
    count(line_no) AS rows_processed, count(line_no) - count(reason) AS rows_loaded, count(reason) AS rows_rejected,
    min(line_no) FILTER (reason IS NOT NULL) AS first_rejected_line
FROM (SELECT DISTINCT file_name FROM landing_lines WHERE ends_with(file_name, '.csv'))
LEFT JOIN ${csv_records} USING (file_name)
GROUP BY file_name
