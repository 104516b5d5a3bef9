SELECT model, layer, row_count, total_amount::DECIMAL(28, 2) AS total_amount
FROM (
    SELECT 'stg_transactions_batch', 'staging', count(*), sum(amount) FROM ${stg_transactions_batch}
    UNION ALL SELECT 'stg_transactions_stream', 'staging', count(*), sum(amount) FROM ${stg_transactions_stream}
    UNION ALL SELECT 'stg_transactions_unified', 'staging', count(*), sum(amount) FROM ${stg_transactions_unified}
    UNION ALL SELECT 'stg_users', 'staging', count(*), NULL FROM ${stg_users}
    UNION ALL SELECT 'int_transactions', 'intermediate', count(*), sum(amount) FROM ${int_transactions}
    UNION ALL SELECT 'int_transactions_metrics', 'intermediate', count(*), sum(total_amount)
        FROM ${int_transactions_metrics}
    UNION ALL SELECT 'int_users_snapshot', 'intermediate', count(*), NULL FROM ${dim_users}
    UNION ALL SELECT 'dim_users_scd2', 'marts', count(*), NULL FROM ${dim_users}
    UNION ALL SELECT 'dim_users', 'marts', count(*), NULL FROM ${dim_users}
    UNION ALL SELECT 'dim_merchants', 'marts', count(*), NULL FROM ${dim_merchants}
    UNION ALL SELECT 'dim_categories', 'marts', count(*), NULL FROM ${dim_categories}
    UNION ALL SELECT 'dim_currencies', 'marts', count(*), NULL FROM ${dim_currencies}
    UNION ALL SELECT 'dim_dates', 'marts', count(*), NULL FROM ${dim_dates}
    UNION ALL SELECT 'fct_transactions', 'marts', count(*), sum(amount) FROM ${fct_transactions}
    UNION ALL SELECT 'fct_daily_transactions', 'marts', count(*), sum(total_amount) FROM ${fct_daily_transactions}
    UNION ALL SELECT 'fct_user_metrics', 'marts', count(*), sum(total_amount) FROM ${fct_user_metrics}
) AS models (model, layer, row_count, total_amount)
