WITH tested (model, keys, required) AS (
    VALUES ('raw_transactions_batch', [], ['tx_id']), ('raw_transactions_stream', [], ['tx_id']),
        ('raw_user_registrations', [], ['user_id']), ('stg_transactions_batch', [], ['tx_id']),
        ('stg_transactions_stream', [], ['tx_id']), ('stg_transactions_unified', [], ['tx_id']),
        ('stg_users', ['user_id'], [
            'first_name', 'last_name', 'email', 'age', 'income_bracket', 'customer_tier', 'risk_profile', 'city',
            'state',
            'country', 'registration_date', 'preferred_categories', 'is_active', 'source_system', 'ingested_at'
        ]),
        ('int_transactions', ['tx_id'], []), ('int_transactions_metrics', [], ['transaction_date']),
        ('dim_users_scd2', ['user_key'], []), ('dim_users', ['user_key', 'user_id'], []),
        ('dim_merchants', ['merchant_key', 'merchant_id'], []),
        ('dim_categories', ['category_key', 'category_name'], []),
        ('dim_currencies', ['currency_key', 'currency_code'], []), ('dim_dates', ['date_key', 'full_date'], []),
        ('fct_transactions', ['tx_id'], ['amount']), ('fct_daily_transactions', [], ['transaction_date']),
        ('fct_user_metrics', [], ['user_id', 'month_start'])
),
every_row (model, content) AS (
    SELECT 'raw_transactions_batch', to_json(t) FROM raw_transactions_batch AS t
    UNION ALL SELECT 'raw_transactions_stream', to_json(t) FROM raw_transactions_stream AS t
    UNION ALL SELECT 'raw_user_registrations', to_json(t) FROM raw_user_registrations AS t
    UNION ALL SELECT 'stg_transactions_batch', to_json(t) FROM ${stg_transactions_batch} AS t
    UNION ALL SELECT 'stg_transactions_stream', to_json(t) FROM ${stg_transactions_stream} AS t
    UNION ALL SELECT 'stg_transactions_unified', to_json(t) FROM ${stg_transactions_unified} AS t
    UNION ALL SELECT 'stg_users', to_json(t) FROM ${stg_users} AS t
    UNION ALL SELECT 'int_transactions', to_json(t) FROM ${int_transactions} AS t
    UNION ALL SELECT 'int_transactions_metrics', to_json(t) FROM ${int_transactions_metrics} AS t
    UNION ALL SELECT 'dim_users_scd2', json_object('user_key', md5(user_id || '-2025-10-01 02:00:00')) FROM ${dim_users}
    UNION ALL SELECT 'dim_users', to_json(t) FROM ${dim_users} AS t
    UNION ALL SELECT 'dim_merchants', to_json(t) FROM ${dim_merchants} AS t
    UNION ALL SELECT 'dim_categories', to_json(t) FROM ${dim_categories} AS t
    UNION ALL SELECT 'dim_currencies', to_json(t) FROM ${dim_currencies} AS t
    UNION ALL SELECT 'dim_dates', to_json(t) FROM ${dim_dates} AS t
    UNION ALL SELECT 'fct_transactions', to_json(t) FROM ${fct_transactions} AS t
    UNION ALL SELECT 'fct_daily_transactions', to_json(t) FROM ${fct_daily_transactions} AS t
    UNION ALL SELECT 'fct_user_metrics', to_json(t) FROM ${fct_user_metrics} AS t
),
tests AS (
    SELECT model, unnest(keys || required) AS column_name, 'not_null' AS test_name FROM tested
    UNION ALL SELECT model, unnest(keys), 'unique' FROM tested
),
counted AS (
    SELECT model, column_name, test_name, content ->> column_name AS value, count(content) AS times
    FROM tests LEFT JOIN every_row USING (model)
    GROUP BY ALL
)
SELECT model, column_name, test_name,
    sum(if(test_name = 'unique', (value IS NOT NULL AND times > 1)::INT, if(value IS NULL, times, 0)))::BIGINT
        AS failures,
    failures = 0 AS passed
FROM counted
GROUP BY model, column_name, test_name
