SELECT risk_profile, count(*) AS user_count, count(*) FILTER (payments > 0) AS paying_users,
    sum(value)::DECIMAL(28, 2) AS total_value, sum(value)::DOUBLE / count(*) AS avg_value,
    median(value::DOUBLE) AS median_value, max(value)::DECIMAL(28, 2) AS max_value
FROM (
    SELECT user_id, risk_profile, count(hash_key) AS payments, coalesce(sum(amount), 0) AS value
    FROM ${dim_users} LEFT JOIN ${stg_transactions_unified} USING (user_id)
    GROUP BY ALL
)
GROUP BY risk_profile
