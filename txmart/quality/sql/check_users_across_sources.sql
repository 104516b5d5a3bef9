SELECT user_id, 'unregistered' AS issue,
    count(*) FILTER (source_system = 'batch_csv') AS batch_count,
    count(*) FILTER (source_system = 'streaming_kafka') AS stream_count,
    (SELECT min(u.user_id) FROM ${dim_users} AS u WHERE lower(trim(u.user_id, ' ')) = lower(trim(t.user_id, ' ')))
        AS likely_user_id
FROM ${stg_transactions_unified} AS t ANTI JOIN ${dim_users} USING (user_id)
WHERE user_id IS NOT NULL
GROUP BY user_id
UNION ALL
SELECT user_id, 'no_transactions', 0, 0, NULL FROM ${dim_users} ANTI JOIN ${stg_transactions_unified} USING (user_id)
