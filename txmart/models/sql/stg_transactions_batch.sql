SELECT tx_id, user_id, amount, currency, merchant, category, tx_timestamp, source_file, ingested_at,
    split_part(source_file, '_', 1) AS data_source,
    split_part(source_file, '_', 2) AS year,
    split_part(source_file, '_', 3) AS month,
    hash_key
FROM ${stg_transactions_unified}
WHERE source_system = 'batch_csv'
