-- The first valid message of each transaction, and whether it was paid within a day of its arrival.
SELECT *, coalesce(abs(epoch_us(tx_timestamp) - epoch_us(received_at)) <= 86400000000, false) AS timely
FROM ${decoded_log}
WHERE status = 'ok'
QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY received_at, topic_partition, topic_offset) = 1
