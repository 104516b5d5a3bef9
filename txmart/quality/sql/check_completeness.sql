WITH cells AS (
    SELECT 'raw_transactions_batch' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_transactions_batch)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_transactions_stream', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_transactions_stream)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_user_registrations', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_user_registrations)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
declared AS (
    SELECT 'raw_transactions_batch' AS table_name, column_name FROM (DESCRIBE raw_transactions_batch)
    UNION ALL SELECT 'raw_transactions_stream', column_name FROM (DESCRIBE raw_transactions_stream)
    UNION ALL SELECT 'raw_user_registrations', column_name FROM (DESCRIBE raw_user_registrations)
)
SELECT table_name, column_name, count(cells.table_name) AS row_count, row_count - count(value) AS null_count,
    count(*) FILTER (trim(value, ' ') = '') AS blank_count,
    (row_count - null_count - blank_count) / nullif(row_count, 0) AS filled_share,
    null_count + blank_count = 0 AS passed
FROM declared LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name
