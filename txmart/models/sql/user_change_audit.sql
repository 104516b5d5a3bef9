WITH seen AS (SELECT * FROM ${valid_profiles} JOIN ${extract_runs} USING (snapshot_at)),
cells AS (
    SELECT user_id, snapshot_at, previous_at, attribute, value
    FROM (
        SELECT * REPLACE (age::VARCHAR AS age, registration_date::VARCHAR AS registration_date,
            is_active::VARCHAR AS is_active)
        FROM seen
    ) UNPIVOT INCLUDE NULLS (value FOR attribute IN (
        first_name, last_name, email, age, income_bracket, customer_tier, risk_profile,
        city, state, country, registration_date, preferred_categories, is_active, source_system
    ))
)
SELECT later.user_id, later.snapshot_at AS changed_at, 'changed' AS change_type, later.attribute,
    earlier.value AS old_value, later.value AS new_value
FROM cells AS later
JOIN cells AS earlier
    ON earlier.user_id = later.user_id AND earlier.attribute = later.attribute
        AND earlier.snapshot_at = later.previous_at
WHERE earlier.value IS DISTINCT FROM later.value
UNION ALL
SELECT user_id, snapshot_at,
    if(EXISTS (FROM seen AS other WHERE other.user_id = seen.user_id AND other.run_no < seen.run_no), 'returned',
        'added'),
    NULL, NULL, NULL
FROM seen
WHERE NOT EXISTS (FROM seen AS other WHERE other.user_id = seen.user_id AND other.run_no = seen.run_no - 1)
UNION ALL
SELECT user_id, next_at, 'removed', NULL, NULL, NULL
FROM seen
WHERE next_at IS NOT NULL
    AND NOT EXISTS (FROM seen AS other WHERE other.user_id = seen.user_id AND other.run_no = seen.run_no + 1)
