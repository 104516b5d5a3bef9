SELECT * FROM raw_transactions_stream
UNION ALL
SELECT *, TIMESTAMP '2025-10-01 00:15:00' FROM transactions_sink
