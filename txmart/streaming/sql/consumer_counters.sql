SELECT topic_partition, date_trunc('hour', received_at) AS received_hour, count(*) AS message_count,
    count(*) FILTER (status <> 'undecodable') AS processed, count(is_first) AS written,
    count(*) FILTER (status IN ('ok', 'refused') AND is_first IS NULL) AS skipped,
    count(*) FILTER (status IN ('undecodable', 'missing_field')) AS errors
FROM ${decoded_log}
LEFT JOIN (SELECT topic_partition, topic_offset, true AS is_first FROM ${first_messages})
    USING (topic_partition, topic_offset)
GROUP BY ALL
