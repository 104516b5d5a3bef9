SELECT (row_number() OVER (ORDER BY total_amount DESC, merchant))::INT AS merchant_rank, *
FROM (
    SELECT merchant, business_type, count(*) AS transaction_count, count(DISTINCT user_id) AS user_count,
        coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_amount
    FROM ${stg_transactions_unified} JOIN ${dim_merchants} ON merchant_id = merchant
    WHERE risk_rating = 'medium'
    GROUP BY ALL
)
QUALIFY merchant_rank <= 100
