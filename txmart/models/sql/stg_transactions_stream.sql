SELECT tx_id, user_id, amount, currency, merchant, category, tx_timestamp, ingested_at,
    processed_at AS airflow_ingested_at, hash_key
FROM ${stg_transactions_unified}
WHERE source_system = 'streaming_kafka'
