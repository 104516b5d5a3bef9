SELECT fields[1] AS tx_id, fields[2] AS user_id, amount, fields[4] AS currency, fields[5] AS merchant,
    fields[6] AS category,
    moment AS tx_timestamp, file_name AS source_file, TIMESTAMP '2025-10-01 00:15:00' AS ingested_at
FROM ${csv_records}
WHERE reason IS NULL AND NOT of_users
