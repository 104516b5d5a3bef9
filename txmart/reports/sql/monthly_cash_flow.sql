WITH months AS (
    SELECT user_id, month_start,
        coalesce(sum(amount) FILTER (category_type = 'income'), 0)::DECIMAL(28, 2) AS income_amount,
        coalesce(sum(amount) FILTER (category_type = 'expense'), 0)::DECIMAL(28, 2) AS expense_amount
    FROM ${payments}
    WHERE user_id IS NOT NULL AND tx_timestamp IS NOT NULL AND amount IS NOT NULL
    GROUP BY ALL
)
SELECT *, (income_amount - expense_amount)::DECIMAL(28, 2) AS net_amount,
    (sum(income_amount - expense_amount) OVER (PARTITION BY user_id ORDER BY month_start))::DECIMAL(28, 2)
        AS running_net
FROM months
