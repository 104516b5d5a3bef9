SELECT tx_id, user_id, amount, currency, merchant, category, tx_timestamp, ingested_at,
    max(copies.airflow_ingested_at) AS airflow_ingested_at, min(copies.airflow_ingested_at) AS first_copied_at,
    count(*) AS copy_count
FROM raw_transactions_stream AS copies
GROUP BY ALL
