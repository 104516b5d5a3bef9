WITH spellings AS (
    SELECT merchant, regexp_replace(trim(lower(merchant), ' '), '^pos\|', '') AS bare, count(*) AS transaction_count
    FROM ${stg_transactions_unified}
    WHERE merchant IS NOT NULL
    GROUP BY merchant
),
matched AS (
    SELECT *, trim(regexp_replace(split_part(bare, ' * ', 1), ' #[0-9]+$', ''), ' ') AS match_name FROM spellings
)
SELECT merchant, match_name,
    first(merchant) OVER (PARTITION BY match_name ORDER BY transaction_count DESC, merchant) AS master_name,
    transaction_count, count(*) OVER business AS spelling_count,
    (sum(transaction_count) OVER business)::BIGINT AS master_transactions
FROM matched
WINDOW business AS (PARTITION BY match_name)
