SELECT tx_id, t.source_system, t.user_id, user_key, merchant_key, category_key, currency_key, date_key,
    amount, 1 AS transaction_count, tx_timestamp, ingested_at, processed_at
FROM ${stg_transactions_unified} AS t
LEFT JOIN ${dim_users} USING (user_id)
LEFT JOIN ${dim_merchants} ON merchant_id = merchant
LEFT JOIN ${dim_categories} ON category_name = category
LEFT JOIN ${dim_currencies} ON currency_code = currency
LEFT JOIN ${dim_dates} ON full_date = tx_timestamp::DATE
