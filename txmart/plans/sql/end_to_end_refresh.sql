WITH arrived AS (
    SELECT *, 'batch_csv' AS source_system, source_file AS origin FROM ${load_transaction_files}
    UNION ALL BY NAME
    SELECT * REPLACE (ingested_at::VARCHAR AS origin), 'streaming_kafka' AS source_system FROM ${consume_topic_resume}
),
raw_rows AS (
    SELECT * FROM ${hashed_raw_rows}
    UNION ALL BY NAME
    SELECT *, TIMESTAMP '2025-10-01 00:15:00' AS processed_at, md5(concat(
        tx_id, '|', user_id, '|', amount, '|', currency, '|', merchant, '|', category, '|', tx_timestamp, '|', origin
    )) AS hash_key
    FROM arrived
),
staged AS (
    SELECT * FROM raw_rows
    QUALIFY row_number() OVER (PARTITION BY source_system, tx_id ORDER BY processed_at DESC, hash_key) = 1
),
registered AS (SELECT user_id FROM raw_user_registrations UNION SELECT user_id FROM ${load_user_files})
SELECT staged.user_id, date_trunc('month', tx_timestamp)::TIMESTAMP AS month_start, md5(registered.user_id) AS user_key,
    count(*) AS transaction_count, sum(amount)::DECIMAL(28, 2) AS total_amount,
    sum(amount)::DOUBLE / count(amount) AS avg_amount,
    min(amount) AS min_amount, max(amount) AS max_amount,
    count(DISTINCT category) AS unique_categories, count(DISTINCT merchant) AS unique_merchants,
    if(avg_amount > 1000, 'high_spender', if(avg_amount > 100, 'medium_spender', 'low_spender')) AS spending_pattern,
    if(transaction_count > 50, 'frequent', if(transaction_count > 20, 'regular', 'occasional')) AS frequency_pattern,
    if(transaction_count > 100 AND avg_amount > 500, 'high_risk',
        if(transaction_count > 50 AND avg_amount > 200, 'medium_risk', 'low_risk')) AS risk_indicator
FROM staged LEFT JOIN registered ON registered.user_id = staged.user_id
GROUP BY staged.user_id, month_start, registered.user_id
