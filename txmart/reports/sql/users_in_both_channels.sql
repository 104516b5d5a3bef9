SELECT user_id,
    count(*) FILTER (NOT streamed) AS batch_count, count(*) FILTER (streamed) AS stream_count,
    (sum(amount) FILTER (NOT streamed))::DECIMAL(28, 2) AS batch_amount,
    (sum(amount) FILTER (streamed))::DECIMAL(28, 2) AS stream_amount,
    min(tx_timestamp) FILTER (NOT streamed) AS first_batch_at, min(tx_timestamp) FILTER (streamed) AS first_stream_at
FROM (SELECT *, source_system = 'streaming_kafka' AS streamed FROM ${stg_transactions_unified})
WHERE user_id IS NOT NULL
GROUP BY user_id
HAVING count(DISTINCT source_system) = 2
