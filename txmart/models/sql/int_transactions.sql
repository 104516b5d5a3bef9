SELECT * EXCLUDE (seen_from)
FROM ${enriched_raw_rows}
QUALIFY row_number() OVER (PARTITION BY source_system, tx_id ORDER BY processed_at DESC, hash_key) = 1
