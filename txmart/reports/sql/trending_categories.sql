WITH months AS (
    SELECT region, month_start, category, count(*) AS transaction_count
    FROM ${payments}
    WHERE known_user AND tx_timestamp IS NOT NULL AND category IS NOT NULL
    GROUP BY ALL
),
gains AS (
    SELECT later.*, coalesce(earlier.transaction_count, 0) AS previous_count,
        later.transaction_count - previous_count AS count_gain
    FROM months AS later
    LEFT JOIN months AS earlier ON earlier.region = later.region AND earlier.category = later.category
        AND earlier.month_start + INTERVAL 1 MONTH = later.month_start
)
SELECT region, month_start,
    (row_number() OVER (PARTITION BY region, month_start ORDER BY count_gain DESC, category))::INT AS trend_rank,
    category, transaction_count, previous_count, count_gain
FROM gains
WHERE count_gain > 0
QUALIFY trend_rank <= 3
