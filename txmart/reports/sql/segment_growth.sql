WITH months AS (
    SELECT customer_tier, month_start, count(DISTINCT user_id) AS active_users,
        sum(amount)::DECIMAL(28, 2) AS total_amount
    FROM ${payments}
    WHERE known_user AND tx_timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT later.*, earlier.active_users AS previous_users, earlier.total_amount AS previous_amount,
    (later.total_amount - earlier.total_amount)::DOUBLE / nullif(abs(earlier.total_amount), 0)::DOUBLE AS growth_rate
FROM months AS later
LEFT JOIN months AS earlier
    ON earlier.customer_tier IS NOT DISTINCT FROM later.customer_tier
        AND earlier.month_start + INTERVAL 1 MONTH = later.month_start
