WITH days AS (
    SELECT category, full_date, count(*) AS payments, sum(amount) AS amount
    FROM ${stg_transactions_unified} JOIN ${dim_dates} ON full_date = tx_timestamp::DATE
    WHERE category IS NOT NULL
    GROUP BY ALL
),
series AS (
    SELECT category, full_date, is_weekend, coalesce(payments, 0) AS transaction_count,
        coalesce(amount, 0)::DECIMAL(28, 2) AS total_amount
    FROM (SELECT category, min(full_date) AS first_day, max(full_date) AS last_day FROM days GROUP BY category)
    JOIN ${dim_dates} ON full_date BETWEEN first_day AND last_day
    LEFT JOIN days USING (category, full_date)
)
SELECT *,
    (sum(total_amount) OVER (by_date ROWS 6 PRECEDING))::DOUBLE / 7 AS avg_amount_7d,
    (sum(total_amount) OVER (by_date ROWS 27 PRECEDING))::DOUBLE / 28 AS avg_amount_28d,
    transaction_count - coalesce(lag(transaction_count, 7) OVER by_date, 0) AS weekly_change
FROM series
WINDOW by_date AS (PARTITION BY category ORDER BY full_date)
