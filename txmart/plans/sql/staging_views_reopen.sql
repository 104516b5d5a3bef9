WITH warehouses (warehouse, run_no, loaded_before) AS (
    VALUES ('dev', 2, TIMESTAMP '2025-04-15 02:00:00'), ('prod', 3, TIMESTAMP 'infinity')
),
views (view_name, sources) AS (
    VALUES ('stg_transactions_batch', ['batch_csv']), ('stg_transactions_stream', ['streaming_kafka']),
        ('stg_transactions_unified', ['batch_csv', 'streaming_kafka']), ('stg_users', ['users'])
),
held (holder, source, user_id, amount) AS (
    SELECT warehouse, source_system, user_id, amount FROM ${staged_per_run} JOIN warehouses USING (run_no)
    UNION ALL SELECT warehouse, 'users', user_id, NULL
    FROM raw_user_registrations JOIN warehouses ON ingested_at < loaded_before
)
SELECT warehouse, view_name, count(source) AS row_count, count(DISTINCT user_id) AS user_count,
    sum(amount)::DECIMAL(28, 2) AS total_amount
FROM (SELECT * FROM warehouses, views) LEFT JOIN held ON holder = warehouse AND list_contains(sources, source)
GROUP BY warehouse, view_name
