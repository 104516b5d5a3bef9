SELECT customer_tier,
    count(*) FILTER (NOT streamed) AS batch_count, count(*) FILTER (streamed) AS stream_count,
    count(DISTINCT user_id) FILTER (NOT streamed) AS batch_users,
    count(DISTINCT user_id) FILTER (streamed) AS stream_users,
    (sum(amount) FILTER (NOT streamed))::DECIMAL(28, 2) AS batch_amount,
    (sum(amount) FILTER (streamed))::DECIMAL(28, 2) AS stream_amount,
    count(*) FILTER (streamed) / count(*) AS stream_share
FROM (SELECT *, source_system = 'streaming_kafka' AS streamed FROM ${payments})
GROUP BY customer_tier
