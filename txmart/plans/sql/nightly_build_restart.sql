WITH builds (build_no, loaded_before) AS (
    VALUES (1, TIMESTAMP '2024-12-15 02:00:00'), (2, TIMESTAMP '2025-04-15 02:00:00'), (3, TIMESTAMP 'infinity')
),
profiles AS (
    SELECT build_no, user_id,
        (first_name, last_name, email, age, income_bracket, customer_tier, risk_profile,
            city, state, country, registration_date, preferred_categories, is_active, source_system) AS profile
    FROM raw_user_registrations JOIN builds ON ingested_at < loaded_before
    WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY build_no, user_id ORDER BY ingested_at DESC, profile) = 1
),
-- One entry for each row of some models, with the first and the last build that holds it.
held (models, first_build, last_build, amount) AS (
    SELECT ['int_transactions', 'fct_transactions'], run_no, 3, amount::DECIMAL(38, 2)
    FROM ${int_transactions_incremental}
    UNION ALL SELECT ['int_transactions_metrics'], run_no, 3, total_amount FROM ${daily_metrics_frozen}
    UNION ALL SELECT ['fct_daily_transactions'], run_no, 3, total_amount FROM ${daily_metrics_frozen}
        WHERE transaction_date IS NOT NULL
    UNION ALL SELECT ['int_users_snapshot', 'dim_users_scd2'], build_no, 3, NULL FROM profiles
        QUALIFY profile IS DISTINCT FROM lag(profile) OVER (PARTITION BY user_id ORDER BY build_no)
    UNION ALL SELECT ['dim_users'], build_no, build_no, NULL FROM profiles
    UNION ALL SELECT ['dim_merchants'], run_no, run_no, NULL FROM ${staged_per_run} GROUP BY run_no, merchant
    UNION ALL SELECT ['dim_categories'], run_no, run_no, NULL FROM ${staged_per_run} GROUP BY run_no, category
    UNION ALL SELECT ['dim_currencies'], run_no, run_no, NULL FROM ${staged_per_run} GROUP BY run_no, currency
    UNION ALL SELECT ['dim_dates'], 1, 3, NULL FROM ${dim_dates}
    UNION ALL SELECT ['fct_user_metrics'], build_no, build_no, sum(amount)
        FROM ${int_transactions_incremental} JOIN builds ON run_no <= build_no
        GROUP BY build_no, user_id, date_trunc('month', tx_timestamp)
),
expected AS (
    SELECT build_no, unnest([
        'int_transactions', 'int_transactions_metrics', 'int_users_snapshot', 'dim_users_scd2', 'dim_users',
        'dim_merchants',
        'dim_categories', 'dim_currencies', 'dim_dates', 'fct_transactions', 'fct_daily_transactions',
        'fct_user_metrics'
    ]) AS model
    FROM builds
)
SELECT build_no, model, count(first_build) AS row_count, sum(amount)::DECIMAL(28, 2) AS total_amount
FROM expected LEFT JOIN held ON list_contains(models, model) AND build_no BETWEEN first_build AND last_build
GROUP BY build_no, model
