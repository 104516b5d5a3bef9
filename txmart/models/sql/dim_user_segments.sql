SELECT u.user_id, customer_tier, risk_profile,
    count(month_start) AS active_months,
    coalesce(sum(transaction_count), 0)::BIGINT AS transaction_count,
    sum(total_amount)::DECIMAL(28, 2) AS total_amount,
    max(month_start)::DATE AS latest_month,
    arg_max(spending_pattern, month_start) AS spending_pattern,
    arg_max(frequency_pattern, month_start) AS frequency_pattern,
    arg_max(risk_indicator, month_start) AS risk_indicator
FROM ${dim_users} AS u
LEFT JOIN ${fct_user_metrics} AS m ON m.user_id = u.user_id AND month_start IS NOT NULL
GROUP BY u.user_id, customer_tier, risk_profile
