WITH marked AS (
    SELECT *, row_number() OVER (PARTITION BY source_system, tx_id ORDER BY processed_at DESC, hash_key) = 1 AS kept
    FROM ${hashed_raw_rows}
)
SELECT source_system, source_file, count(*) AS raw_rows, count(*) FILTER (kept) AS staged_rows,
    count(*) FILTER (NOT kept) AS dropped_rows, count(tx_timestamp) FILTER (kept) AS daily_rows,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS raw_amount,
    coalesce(sum(amount) FILTER (kept), 0)::DECIMAL(28, 2) AS staged_amount,
    coalesce(sum(amount) FILTER (kept AND tx_timestamp IS NOT NULL), 0)::DECIMAL(28, 2) AS daily_amount
FROM marked
GROUP BY source_system, source_file
