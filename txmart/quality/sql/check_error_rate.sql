SELECT *, error_count / nullif(record_count, 0) AS error_rate, coalesce(error_rate < 0.005, true) AS passed
FROM (
    SELECT 'transaction_files' AS source_name, count(*) AS record_count, count(reason) AS error_count
    FROM ${csv_records} WHERE NOT of_users
    UNION ALL SELECT 'user_files', count(*), count(reason) FROM ${csv_records} WHERE of_users
    UNION ALL SELECT 'messages', count(*), count(*) FILTER (status <> 'ok') FROM ${decoded_log}
)
