SELECT fields[1] AS user_id, fields[2] AS first_name, fields[3] AS last_name, fields[4] AS email, age,
    fields[6] AS income_bracket, fields[7] AS customer_tier, fields[8] AS risk_profile,
    fields[9] AS city, fields[10] AS state, fields[11] AS country, moment AS registration_date,
    fields[13] AS preferred_categories, is_active, fields[15] AS source_system,
    TIMESTAMP '2025-10-01 00:15:00' AS ingested_at
FROM ${csv_records}
WHERE reason IS NULL AND of_users
