SELECT *, matched_amount::DOUBLE / nullif(overall_amount, 0)::DOUBLE AS wallet_share
FROM (
    SELECT category_name, count(DISTINCT user_id) AS preferring_users,
        count(DISTINCT user_id) FILTER (category = category_name) AS buying_users,
        count(*) FILTER (category = category_name) AS transaction_count,
        coalesce(sum(amount) FILTER (category = category_name), 0)::DECIMAL(28, 2) AS matched_amount,
        coalesce(sum(amount), 0)::DECIMAL(28, 2) AS overall_amount
    FROM ${bridge_user_category} LEFT JOIN ${stg_transactions_unified} USING (user_id)
    GROUP BY category_name
)
