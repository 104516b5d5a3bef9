-- Every transaction with its user's current profile and its category's group.
SELECT t.*, u.user_id IS NOT NULL AS known_user, customer_tier, risk_profile, age_group, income_bracket, state, region,
    category_group, category_type, date_trunc('month', tx_timestamp)::DATE AS month_start
FROM ${stg_transactions_unified} AS t
LEFT JOIN ${dim_users} AS u ON u.user_id = t.user_id
JOIN ${dim_categories} ON category_name IS NOT DISTINCT FROM category
