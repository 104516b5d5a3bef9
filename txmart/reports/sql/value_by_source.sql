SELECT *,
    total_amount::DOUBLE / nullif(sum(total_amount) OVER (PARTITION BY user_id), 0)::DOUBLE AS value_share,
    row_number() OVER (PARTITION BY user_id ORDER BY total_amount DESC, source_system) = 1 AS is_top_source
FROM (
    SELECT user_id, source_system, count(*) AS transaction_count,
        coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_amount
    FROM ${stg_transactions_unified}
    WHERE user_id IS NOT NULL
    GROUP BY ALL
)
