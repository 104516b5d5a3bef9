SELECT *, 'existing' AS origin FROM transactions_sink
UNION ALL
SELECT *, 'topic' FROM ${consume_topic} ANTI JOIN transactions_sink USING (tx_id)
