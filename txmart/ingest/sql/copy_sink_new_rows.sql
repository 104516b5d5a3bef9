SELECT *, TIMESTAMP '2025-10-01 00:15:00' AS airflow_ingested_at,
    tx_id IN (SELECT tx_id FROM raw_transactions_stream) AS seen_before
FROM transactions_sink ANTI JOIN raw_transactions_stream USING (tx_id, ingested_at)
