SELECT source_file, count(*) AS row_count, sum(amount)::DECIMAL(28, 2) AS total_amount, is_new
FROM (
    SELECT *, false AS is_new FROM raw_transactions_batch
    UNION ALL
    SELECT *, true FROM ${load_transaction_files} ANTI JOIN raw_transactions_batch USING (source_file)
)
GROUP BY source_file, is_new
