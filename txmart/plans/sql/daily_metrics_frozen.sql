SELECT * EXCLUDE (first_run, last_run, after_run), after_run AS run_no FROM ${metrics_per_run}
WHERE after_run = first_run
