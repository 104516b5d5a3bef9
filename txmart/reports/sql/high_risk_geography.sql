SELECT state, region, count(*) AS transaction_count, count(*) FILTER (risky) AS high_risk_count,
    count(DISTINCT user_id) FILTER (risky) AS high_risk_users,
    coalesce(sum(amount) FILTER (risky), 0)::DECIMAL(28, 2) AS high_risk_amount,
    count(*) FILTER (risky) / count(*) AS high_risk_share
FROM ${payments}
JOIN (SELECT user_id, month_start, risk_indicator = 'high_risk' AS risky FROM ${fct_user_metrics})
    USING (user_id, month_start)
WHERE known_user
GROUP BY ALL
