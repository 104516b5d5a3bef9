SELECT * FROM ${staged_per_run} QUALIFY run_no = min(run_no) OVER (PARTITION BY hash_key)
