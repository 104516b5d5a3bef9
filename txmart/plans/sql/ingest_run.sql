WITH targets (target_table, rows_before, copied) AS (
    VALUES ('raw_transactions_stream', (SELECT count(*) FROM raw_transactions_stream),
        (SELECT count(*) FROM transactions_sink)),
        ('raw_transactions_batch', (SELECT count(*) FROM raw_transactions_batch), 0),
        ('raw_user_registrations', (SELECT count(*) FROM raw_user_registrations), 0)
),
loads AS (
    SELECT target_table, count(file_name) AS total_files,
        count(*) FILTER (status = 'success') AS successful_files, count(*) FILTER (status = 'skipped') AS skipped_files,
        rows_before, coalesce(sum(rows_processed), copied)::BIGINT AS rows_read,
        coalesce(sum(rows_loaded), copied)::BIGINT AS rows_loaded,
        coalesce(sum(rows_rejected), 0)::BIGINT AS rows_rejected
    FROM targets LEFT JOIN ${file_load_report} USING (target_table)
    GROUP BY target_table, rows_before, copied
)
SELECT *, rows_before + rows_loaded AS rows_after FROM loads
