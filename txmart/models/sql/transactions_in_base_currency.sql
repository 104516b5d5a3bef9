-- The division is done in whole cents, since DuckDB divides decimals as doubles.
WITH rated AS (
    SELECT source_system, tx_id, amount, currency,
        if(currency IS NULL, NULL, coalesce(rate, 1))::DECIMAL(9, 2) AS base_exchange_rate,
        rate IS NOT NULL AS rate_listed,
        (amount::DECIMAL(28, 2) * 100)::HUGEINT AS cents, (base_exchange_rate * 100)::HUGEINT AS hundredths
    FROM ${stg_transactions_unified} LEFT JOIN ${listed_currencies} USING (currency)
)
SELECT * EXCLUDE (cents, hundredths),
    ((sign(cents) * ((200 * abs(cents) + hundredths) // (2 * hundredths)))::DECIMAL(28, 0) * 0.01)::DECIMAL(28, 2)
        AS amount_usd
FROM rated
