SELECT tx_id, b.source_file, b.amount AS batch_amount, s.amount AS stream_amount,
    (b.amount::DECIMAL(27, 2) - s.amount)::DECIMAL(28, 2) AS amount_gap,
    concat_ws(',',
        if(b.user_id IS DISTINCT FROM s.user_id, 'user_id', NULL),
        if(b.amount IS DISTINCT FROM s.amount, 'amount', NULL),
        if(b.currency IS DISTINCT FROM s.currency, 'currency', NULL),
        if(b.merchant IS DISTINCT FROM s.merchant, 'merchant', NULL),
        if(b.category IS DISTINCT FROM s.category, 'category', NULL),
        if(date_trunc('second', b.tx_timestamp) IS DISTINCT FROM date_trunc('second', s.tx_timestamp), 'tx_timestamp',
            NULL)
    ) AS differing_fields
FROM ${stg_transactions_batch} AS b JOIN ${stg_transactions_stream} AS s USING (tx_id)
