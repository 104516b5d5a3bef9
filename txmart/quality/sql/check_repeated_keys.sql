WITH keyed (table_name, key_value, loaded_at, content) AS (
    SELECT 'raw_transactions_batch', tx_id, ingested_at,
        json_array(user_id, amount::VARCHAR, currency, merchant, category, tx_timestamp)
    FROM raw_transactions_batch
    UNION ALL
    SELECT 'raw_transactions_stream', tx_id, airflow_ingested_at,
        json_array(user_id, amount::VARCHAR, currency, merchant, category, tx_timestamp)
    FROM raw_transactions_stream
    UNION ALL
    SELECT 'raw_user_registrations', user_id, ingested_at, json_array(
        first_name, last_name, email, age, income_bracket, customer_tier, risk_profile,
        city, state, country, registration_date, preferred_categories, is_active, source_system
    )
    FROM raw_user_registrations
)
SELECT table_name, key_value, count(*) AS row_count, count(DISTINCT content) AS version_count,
    min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
    count(DISTINCT content) FILTER (is_last) > 1 AS ambiguous
FROM (SELECT *, loaded_at = max(loaded_at) OVER (PARTITION BY table_name, key_value) AS is_last FROM keyed)
WHERE key_value IS NOT NULL
GROUP BY table_name, key_value
HAVING count(*) > 1
