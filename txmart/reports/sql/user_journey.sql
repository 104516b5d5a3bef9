WITH moves AS (
    SELECT user_id, category AS from_category, lead(category) OVER turns AS to_category,
        source_system <> lead(source_system) OVER turns AS switches
    FROM ${stg_transactions_unified}
    WHERE user_id IS NOT NULL AND tx_timestamp IS NOT NULL AND category IS NOT NULL
    WINDOW turns AS (PARTITION BY user_id ORDER BY tx_timestamp, source_system, tx_id NULLS LAST)
)
SELECT from_category, to_category, count(*) AS move_count, count(DISTINCT user_id) AS user_count,
    count(*) FILTER (switches) AS channel_switches,
    count(*) / sum(count(*)) OVER (PARTITION BY from_category) AS move_share
FROM moves
WHERE to_category IS NOT NULL
GROUP BY from_category, to_category
