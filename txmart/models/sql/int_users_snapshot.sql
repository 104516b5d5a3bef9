-- A version is an unbroken stretch of runs in which a user has one and the same profile.
WITH sightings AS (
    SELECT * EXCLUDE (run_no, previous_at), run_no - row_number() OVER (
        PARTITION BY user_id, first_name, last_name, email, age, income_bracket, customer_tier, risk_profile,
            city, state, country, registration_date, preferred_categories, is_active, source_system
        ORDER BY run_no
    ) AS stretch
    FROM ${valid_profiles} JOIN ${extract_runs} USING (snapshot_at)
),
stretches AS (
    SELECT * EXCLUDE (snapshot_at, next_at), min(snapshot_at) AS valid_from,
        last(next_at ORDER BY snapshot_at) AS valid_to
    FROM sightings
    GROUP BY ALL
)
SELECT * EXCLUDE (stretch), md5(concat(user_id, '|', valid_from)) AS scd_id FROM stretches
