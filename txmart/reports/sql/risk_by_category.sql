SELECT *, transaction_count / sum(transaction_count) OVER (PARTITION BY risk_profile) AS profile_share,
    profile_share / (sum(transaction_count) OVER (PARTITION BY merchant_category) / sum(transaction_count) OVER ())
        AS lift
FROM (
    SELECT risk_profile, merchant_category, count(*) AS transaction_count
    FROM ${payments} JOIN ${dim_merchants} ON merchant_id = merchant
    WHERE known_user
    GROUP BY ALL
)
