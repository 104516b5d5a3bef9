-- The tiny margin keeps rounding from flagging an amount that lies exactly three deviations from the mean.
WITH judged AS (
    SELECT *, coalesce(
        stddev_samp(amount) OVER own > 0
            AND abs(amount - avg(amount) OVER own) > (3 + 1e-10) * stddev_samp(amount) OVER own,
        false
    ) AS unusual
    FROM ${payments}
    WHERE known_user AND amount IS NOT NULL
    WINDOW own AS (PARTITION BY user_id)
)
SELECT customer_tier, risk_profile, count(*) AS transaction_count,
    count(*) FILTER (unusual) AS unusual_count, count(DISTINCT user_id) FILTER (unusual) AS unusual_users,
    coalesce(sum(amount) FILTER (unusual), 0)::DECIMAL(28, 2) AS unusual_amount,
    count(*) FILTER (unusual) / count(*) AS unusual_share
FROM judged
GROUP BY ALL
