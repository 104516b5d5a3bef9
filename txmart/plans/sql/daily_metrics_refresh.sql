SELECT * EXCLUDE (after_run) FROM ${metrics_per_run} WHERE after_run = 3
