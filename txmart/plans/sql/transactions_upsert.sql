WITH compared AS (
    SELECT *, hash_key IS DISTINCT FROM lag(hash_key) OVER (PARTITION BY source_system, tx_id ORDER BY run_no)
        AS changed
    FROM ${staged_per_run}
)
SELECT tx_id, user_id, amount, currency, merchant, category, tx_timestamp,
    source_system, ingested_at, processed_at, source_file, hash_key,
    min(run_no) OVER same AS inserted_run, max(if(changed, run_no, NULL)) OVER same AS changed_run
FROM compared
WINDOW same AS (PARTITION BY source_system, tx_id)
QUALIFY run_no = 3
