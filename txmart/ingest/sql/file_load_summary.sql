SELECT count(*) AS total_files, count(*) FILTER (status = 'success') AS successful_files,
    count(*) FILTER (status = 'error') AS failed_files, count(*) FILTER (status = 'skipped') AS skipped_files,
    coalesce(sum(rows_processed), 0)::BIGINT AS rows_processed,
    coalesce(sum(rows_loaded), 0)::BIGINT AS rows_loaded,
    coalesce(sum(rows_rejected), 0)::BIGINT AS rows_rejected
FROM ${file_load_report}
