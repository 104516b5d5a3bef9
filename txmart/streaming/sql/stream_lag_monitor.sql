SELECT date_trunc('hour', received_at) AS received_hour, count(*) AS message_count, count(delay) AS measured_count,
    count(*) FILTER (delay > 300) AS late_count, count(*) FILTER (delay < 0) AS early_count,
    max(delay) AS max_lag_seconds, count(*) FILTER (delay > 300) = 0 AS goal_met
FROM (SELECT *, if(repaired, NULL, (epoch_us(received_at) - epoch_us(tx_timestamp)) / 1e6) AS delay FROM ${decoded_log})
WHERE status = 'ok'
GROUP BY received_hour
