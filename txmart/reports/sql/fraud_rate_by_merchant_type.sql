SELECT business_type, count(*) AS transaction_count, count(is_fraud) AS reviewed_count,
    count(*) FILTER (is_fraud) AS fraud_count,
    coalesce(sum(amount) FILTER (is_fraud), 0)::DECIMAL(28, 2) AS fraud_amount,
    count(*) FILTER (is_fraud) / nullif(count(is_fraud), 0) AS fraud_rate
FROM ${stg_transactions_unified}
JOIN ${dim_merchants} ON merchant_id IS NOT DISTINCT FROM merchant
LEFT JOIN ${verdicts} USING (tx_id)
GROUP BY business_type
