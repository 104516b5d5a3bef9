SELECT
    coalesce(s.transaction_date, a.transaction_date) AS transaction_date,
    coalesce(s.source_system, a.source_system) AS source_system,
    coalesce(s.transaction_tier, a.transaction_tier) AS transaction_tier,
    coalesce(s.transaction_count, 0) AS stored_count,
    coalesce(a.transaction_count, 0) AS actual_count,
    coalesce(s.total_amount, 0) AS stored_amount,
    coalesce(a.total_amount, 0) AS actual_amount
FROM ${daily_metrics_frozen} AS s FULL JOIN ${int_transactions_metrics} AS a USING (metric_key)
WHERE stored_count <> actual_count OR stored_amount <> actual_amount
