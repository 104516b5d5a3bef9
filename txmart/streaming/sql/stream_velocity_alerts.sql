SELECT tx_id, user_id, tx_timestamp, count(*) OVER recent AS window_count,
    coalesce(sum(amount) OVER recent, 0)::DECIMAL(28, 2) AS window_amount
FROM ${first_messages}
WHERE timely AND user_id IS NOT NULL
WINDOW recent AS (PARTITION BY user_id ORDER BY tx_timestamp RANGE BETWEEN INTERVAL 10 MINUTE PRECEDING AND CURRENT ROW)
QUALIFY window_count >= 4
