WITH segments AS (
    SELECT customer_tier, category_group, count(*) AS transaction_count, count(DISTINCT user_id) AS user_count,
        sum(amount)::DECIMAL(28, 2) AS total_amount
    FROM ${payments}
    GROUP BY ALL
)
SELECT *, if(total_amount IS NULL, NULL, (
    SELECT 1 + count(*) FROM segments AS other
    WHERE other.category_group = segments.category_group AND other.total_amount > segments.total_amount
))::INT AS tier_rank
FROM segments
