WITH keyed AS (
    SELECT fact.*, merchant, category, currency
    FROM ${fct_transactions} AS fact
    JOIN ${stg_transactions_unified} AS source
        ON source.source_system = fact.source_system AND source.tx_id IS NOT DISTINCT FROM fact.tx_id
),
lookups (fact, key_column, value, found) AS (
    SELECT 'fct_transactions', 'user_key', user_id, user_key FROM keyed
    UNION ALL SELECT 'fct_transactions', 'merchant_key', merchant, merchant_key FROM keyed
    UNION ALL SELECT 'fct_transactions', 'category_key', category, category_key FROM keyed
    UNION ALL SELECT 'fct_transactions', 'currency_key', currency, currency_key FROM keyed
    UNION ALL SELECT 'fct_transactions', 'date_key', tx_timestamp::DATE::VARCHAR, date_key FROM keyed
    UNION ALL SELECT 'fct_daily_transactions', 'date_key', transaction_date::VARCHAR, date_key
        FROM ${fct_daily_transactions}
    UNION ALL SELECT 'fct_user_metrics', 'user_key', user_id, user_key FROM ${fct_user_metrics}
),
declared (fact, key_column) AS (
    SELECT 'fct_transactions', unnest(['user_key', 'merchant_key', 'category_key', 'currency_key', 'date_key'])
    UNION ALL VALUES ('fct_daily_transactions', 'date_key'), ('fct_user_metrics', 'user_key')
)
SELECT fact, key_column, count(lookups.fact) AS row_count, row_count - count(value) AS null_source_rows,
    count(value) FILTER (found IS NULL) AS orphan_rows, count(DISTINCT value) FILTER (found IS NULL) AS orphan_values,
    orphan_rows = 0 AS passed
FROM declared LEFT JOIN lookups USING (fact, key_column)
GROUP BY fact, key_column
