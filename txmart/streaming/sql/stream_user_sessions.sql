WITH marked AS (
    SELECT *, coalesce(tx_timestamp > lag(tx_timestamp) OVER turns + INTERVAL 30 MINUTE, true) AS opens
    FROM ${first_messages}
    WHERE timely AND user_id IS NOT NULL
    WINDOW turns AS (PARTITION BY user_id ORDER BY tx_timestamp)
)
SELECT user_id, min(tx_timestamp) AS session_start, max(tx_timestamp) AS session_end, count(*) AS transaction_count,
    count(DISTINCT category) AS category_count, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_amount
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY tx_timestamp) AS session_no FROM marked)
GROUP BY user_id, session_no
