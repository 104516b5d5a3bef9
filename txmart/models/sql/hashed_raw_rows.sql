-- Every raw transaction row in the unified shape, with its hash and the first of three runs that sees it.
SELECT
    * EXCLUDE (origin),
    md5(concat(
        tx_id, '|', user_id, '|', amount, '|', currency, '|', merchant, '|', category, '|', tx_timestamp, '|', origin
    )) AS hash_key,
    CASE WHEN processed_at < '2024-12-15 02:00' THEN 1 WHEN processed_at < '2025-04-15 02:00'
        THEN 2 ELSE 3 END AS seen_from
FROM (
    SELECT tx_id, user_id, amount, currency, merchant, category, tx_timestamp, 'batch_csv' AS source_system,
        ingested_at, ingested_at AS processed_at, source_file, source_file AS origin
    FROM raw_transactions_batch
    UNION ALL
    SELECT tx_id, user_id, amount, currency, merchant, category, tx_timestamp, 'streaming_kafka',
        ingested_at, airflow_ingested_at, NULL, ingested_at::VARCHAR
    FROM raw_transactions_stream
)
