SELECT transaction_date, source_system, transaction_tier,
    count(*) AS transaction_count,
    count(DISTINCT user_id) AS unique_users,
    count(DISTINCT merchant) AS unique_merchants,
    count(DISTINCT category) AS unique_categories,
    count(DISTINCT currency) AS currency_count,
    sum(amount)::DECIMAL(28, 2) AS total_amount,
    sum(amount)::DOUBLE / count(amount) AS avg_amount,
    min(amount) AS min_amount,
    max(amount) AS max_amount,
    md5(concat(transaction_date, '|', source_system, '|', transaction_tier)) AS metric_key
FROM ${int_transactions}
GROUP BY transaction_date, source_system, transaction_tier
