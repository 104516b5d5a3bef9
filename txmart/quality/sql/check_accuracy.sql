SELECT source_system, tx_id, unnest([name FOR name IN [
    if(NOT if(source_system = 'batch_csv', amount BETWEEN -200 AND 2000, amount BETWEEN -500 AND 3000), 'amount_range',
        NULL),
    if(currency IS NOT NULL AND kind IS NULL, 'currency', NULL),
    if(category NOT IN (
        'groceries', 'rent', 'salary', 'entertainment', 'utilities', 'transport', 'health', 'shopping', 'travel',
        'investment',
        'dining', 'education', 'online_shopping', 'food_delivery', 'ride_sharing', 'streaming_services', 'gaming',
        'social_media',
        'mobile_apps', 'digital_subscriptions', 'crypto_trading', 'peer_to_peer', 'micro_transactions',
        'instant_transfers'
    ), 'category', NULL),
    if(tx_timestamp < '2024-01-01' OR tx_timestamp >= '2026-09-27', 'date_range', NULL),
    if(tx_timestamp > ingested_at, 'future', NULL)
] IF name IS NOT NULL]) AS rule_name, amount, currency, category, tx_timestamp
FROM ${stg_transactions_unified} LEFT JOIN ${listed_currencies} USING (currency)
