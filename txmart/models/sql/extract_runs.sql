-- The archived extracts in order, each with the times of its neighbours.
SELECT snapshot_at, row_number() OVER runs AS run_no,
    lag(snapshot_at) OVER runs AS previous_at, lead(snapshot_at) OVER runs AS next_at
FROM (SELECT DISTINCT snapshot_at FROM user_extracts)
WINDOW runs AS (ORDER BY snapshot_at)
