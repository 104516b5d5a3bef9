SELECT time_bucket(INTERVAL 5 MINUTE, tx_timestamp) AS window_start, window_start + INTERVAL 5 MINUTE AS window_end,
    currency,
    count(*) AS transaction_count, count(*) FILTER (amount > 1000) AS high_value_count,
    sum(amount)::DECIMAL(28, 2) AS total_amount, max(amount) AS max_amount
FROM ${first_messages}
WHERE timely
GROUP BY window_start, currency
