SELECT tx_id, user_id, amount, tx_timestamp,
    if(amount > 1000, 'high_value', if(amount > 100, 'medium_value', 'low_value')) AS transaction_tier,
    user_key IS NOT NULL AS known_user, customer_tier, risk_profile, region,
    past_max_amount, coalesce(amount > past_max_amount, false) AS above_past_max
FROM ${consume_topic}
LEFT JOIN ${dim_users} USING (user_id)
LEFT JOIN (SELECT user_id, max(amount) AS past_max_amount FROM ${stg_transactions_unified} GROUP BY user_id)
    USING (user_id)
