WITH months AS (
    SELECT user_id, date_trunc('month', tx_timestamp)::TIMESTAMP AS month_start, user_key,
        count(*) AS transaction_count,
        sum(amount)::DECIMAL(28, 2) AS total_amount, sum(amount)::DOUBLE / count(amount) AS avg_amount,
        min(amount) AS min_amount, max(amount) AS max_amount,
        count(DISTINCT category) AS unique_categories, count(DISTINCT merchant) AS unique_merchants
    FROM ${stg_transactions_unified} LEFT JOIN ${dim_users} USING (user_id)
    GROUP BY ALL
)
SELECT *,
    if(avg_amount > 1000, 'high_spender', if(avg_amount > 100, 'medium_spender', 'low_spender')) AS spending_pattern,
    if(transaction_count > 50, 'frequent', if(transaction_count > 20, 'regular', 'occasional')) AS frequency_pattern,
    if(transaction_count > 100 AND avg_amount > 500, 'high_risk',
        if(transaction_count > 50 AND avg_amount > 200, 'medium_risk', 'low_risk')) AS risk_indicator
FROM months
