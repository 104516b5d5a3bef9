-- Each user's last-loaded profile in the raw table and in each archived extract.
SELECT * EXCLUDE (ingested_at)
FROM ${described_profiles}
WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_id, snapshot_at
    ORDER BY ingested_at DESC, first_name, last_name, email, age, income_bracket, customer_tier, risk_profile,
        city, state, country, registration_date, preferred_categories, is_active, source_system
) = 1
