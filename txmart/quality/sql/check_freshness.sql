WITH delays AS (
    SELECT source_system, date_trunc('month', tx_timestamp)::DATE AS month_start, arrival,
        epoch_us(arrival) - epoch_us(if(source_system = 'batch_csv', month_start + INTERVAL 1 MONTH, tx_timestamp))
            AS micros
    FROM ${stg_transactions_unified}
    JOIN (SELECT source_system, tx_id, min(processed_at) AS arrival FROM ${hashed_raw_rows} GROUP BY ALL)
        USING (source_system, tx_id)
    WHERE tx_timestamp IS NOT NULL
)
SELECT source_system, month_start, count(*) AS transaction_count,
    count(*) FILTER (micros > if(source_system = 'batch_csv', 86400000000, 300000000)) AS late_count,
    max(micros) / 1e6 AS max_delay_seconds, max(arrival) AS last_arrival, late_count = 0 AS passed
FROM delays
GROUP BY source_system, month_start
