SELECT business_unit, t.source_system, tx_id, tx_timestamp, amount, currency, merchant, category, category_group,
    business_type, risk_rating, fiscal_year, fiscal_quarter, user_key, customer_tier, age_group, region
FROM ${stg_transactions_unified} AS t
JOIN ${dim_categories} ON category_name IS NOT DISTINCT FROM category
JOIN ${dim_merchants} ON merchant_id IS NOT DISTINCT FROM merchant
LEFT JOIN ${dim_dates} ON full_date = tx_timestamp::DATE
LEFT JOIN ${dim_users} AS u ON u.user_id = t.user_id
