SELECT t.source_system, tx_id, t.user_id, amount, tx_timestamp, user_key, effective_date, customer_tier, risk_profile,
    region
FROM ${stg_transactions_unified} AS t
LEFT JOIN ${dim_users_scd2} AS u
    ON u.user_id = t.user_id AND effective_date <= tx_timestamp AND tx_timestamp < coalesce(end_date, 'infinity')
