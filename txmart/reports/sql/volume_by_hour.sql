SELECT date_trunc('hour', tx_timestamp) AS transaction_hour, region,
    count(*) AS transaction_count, count(DISTINCT user_id) AS user_count, sum(amount)::DECIMAL(28, 2) AS total_amount
FROM ${payments}
WHERE tx_timestamp IS NOT NULL
GROUP BY ALL
