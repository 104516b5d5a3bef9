WITH contents AS (
    SELECT source_system, tx_id, user_id, amount, currency, merchant, category, tx_timestamp,
        min(processed_at) AS first_loaded_at
    FROM ${hashed_raw_rows}
    GROUP BY ALL
)
SELECT source_system, tx_id, first_loaded_at, v.processed_at AS valid_loaded_at,
    concat_ws(',',
        if(c.user_id IS DISTINCT FROM v.user_id, 'user_id', NULL),
        if(c.amount IS DISTINCT FROM v.amount, 'amount', NULL),
        if(c.currency IS DISTINCT FROM v.currency, 'currency', NULL),
        if(c.merchant IS DISTINCT FROM v.merchant, 'merchant', NULL),
        if(c.category IS DISTINCT FROM v.category, 'category', NULL),
        if(c.tx_timestamp IS DISTINCT FROM v.tx_timestamp, 'tx_timestamp', NULL)
    ) AS changed_fields,
    c.amount AS old_amount, v.amount AS valid_amount
FROM contents AS c JOIN ${stg_transactions_unified} AS v USING (source_system, tx_id)
WHERE changed_fields <> ''
