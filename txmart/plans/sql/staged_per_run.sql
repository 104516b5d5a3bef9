-- The intermediate transactions as each of three runs derives them from all raw rows that it sees.
SELECT * EXCLUDE (seen_from)
FROM ${enriched_raw_rows} JOIN (VALUES (1), (2), (3)) AS runs (run_no) ON seen_from <= run_no
QUALIFY row_number() OVER (PARTITION BY run_no, source_system, tx_id ORDER BY processed_at DESC, hash_key) = 1
