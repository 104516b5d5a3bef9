SELECT md5(coalesce(currency, '_null_')) AS currency_key, currency AS currency_code,
    coalesce(kind, 'other') AS currency_type, coalesce(area, 'Other') AS currency_region,
    coalesce(rate, 1)::DECIMAL(9, 2) AS base_exchange_rate, true AS is_active, true AS is_current
FROM (SELECT DISTINCT currency FROM ${stg_transactions_unified})
LEFT JOIN ${listed_currencies} USING (currency)
