WITH members AS (
    SELECT user_id, date_trunc('month', registration_date)::DATE AS cohort_month
    FROM ${dim_users} WHERE registration_date IS NOT NULL
),
events AS (
    SELECT cohort_month, datediff('month', cohort_month, tx_timestamp)::INT AS month_no, user_id AS payer, amount
    FROM ${stg_transactions_unified} JOIN members USING (user_id)
    WHERE tx_timestamp >= cohort_month
    UNION ALL SELECT cohort_month, 0, NULL, NULL FROM members
),
months AS (
    SELECT cohort_month, month_no, cohort_users, count(DISTINCT payer) AS paying_users,
        paying_users / cohort_users AS retention_rate, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_amount
    FROM events JOIN (SELECT cohort_month, count(*) AS cohort_users FROM members GROUP BY ALL) USING (cohort_month)
    GROUP BY cohort_month, month_no, cohort_users
)
SELECT *,
    (sum(total_amount) OVER (PARTITION BY cohort_month ORDER BY month_no))::DOUBLE / cohort_users AS value_per_user
FROM months
