SELECT transaction_date, source_system, transaction_tier, date_key,
    metrics.* EXCLUDE (transaction_date, source_system, transaction_tier, metric_key),
    MAP {'high_value': 'premium', 'medium_value': 'standard', 'low_value': 'basic'}[transaction_tier] AS value_category,
    year(transaction_date)::INT AS year, month(transaction_date)::INT AS month, day(transaction_date)::INT AS day,
    (dayofweek(transaction_date) + 1)::INT AS day_of_week
FROM ${int_transactions_metrics} AS metrics
LEFT JOIN ${dim_dates} ON full_date = transaction_date
WHERE transaction_date IS NOT NULL
