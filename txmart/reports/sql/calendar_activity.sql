SELECT dates.*, count(hash_key) AS transaction_count, count(DISTINCT user_id) AS user_count,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_amount
FROM ${dim_dates} AS dates LEFT JOIN ${stg_transactions_unified} ON full_date = tx_timestamp::DATE
GROUP BY ALL
