SELECT source_system, count(*) AS transaction_count, count(DISTINCT user_id) AS user_count,
    sum(amount)::DECIMAL(28, 2) AS total_amount, sum(amount)::DOUBLE / count(amount) AS avg_amount,
    stddev_samp(amount) AS stddev_amount, count(*) FILTER (amount < 0) / nullif(count(amount), 0) AS refund_share,
    quantile_cont(amount::DOUBLE, 0.25) AS p25_amount, quantile_cont(amount::DOUBLE, 0.5) AS p50_amount,
    quantile_cont(amount::DOUBLE, 0.75) AS p75_amount, quantile_cont(amount::DOUBLE, 0.95) AS p95_amount
FROM ${stg_transactions_unified}
GROUP BY source_system
