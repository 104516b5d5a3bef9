-- Every message with its status and fields. DuckDB reads the first of repeated keys, passes long numbers through
-- a double and accepts some text that isn't JSON, so payloads of those kinds are tested against Python's decoder.
WITH objects AS (
    SELECT *, CASE WHEN json_valid(payload) THEN if(json_type(payload) = 'OBJECT', payload, NULL) END::JSON AS body
    FROM topic_messages
),
typed AS (
    SELECT *, body ->> 'timestamp' AS time_text,
        if(
            json_type(body, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                OR json_type(body, '$.amount') = 'VARCHAR' AND regexp_full_match(body ->> 'amount', '[+-]?\d+(\.\d+)?'),
            try_cast(body ->> 'amount' AS DECIMAL(18, 2)), NULL
        ) AS number,
        if(
            regexp_full_match(time_text,
                '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?'),
            try_cast(regexp_replace(time_text, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP), NULL
        ) AS moment
    FROM objects
),
judged AS (
    SELECT *, CASE
        WHEN body IS NULL THEN 'undecodable'
        WHEN NOT list_has_all(json_keys(body), ['tx_id', 'user_id', 'amount', 'currency', 'merchant', 'category'])
            THEN 'missing_field'
        WHEN json_type(body, '$.tx_id') <> 'VARCHAR' OR json_type(body, '$.amount') <> 'NULL' AND number IS NULL
            THEN 'refused'
        WHEN NOT list_has_all(
            ['VARCHAR', 'NULL'], json_type(body, ['$.user_id', '$.currency', '$.merchant', '$.category', '$.timestamp'])
        ) THEN 'refused'
        ELSE 'ok'
    END AS status, if(status = 'ok', body, NULL) AS valid
    FROM typed
)
SELECT topic_partition, topic_offset, received_at, status,
    valid ->> 'tx_id' AS tx_id, valid ->> 'user_id' AS user_id, if(status = 'ok', number, NULL) AS amount,
    valid ->> 'currency' AS currency, valid ->> 'merchant' AS merchant, valid ->> 'category' AS category,
    if(status = 'ok' AND time_text IS NOT NULL, coalesce(moment, received_at), NULL) AS tx_timestamp,
    status = 'ok' AND time_text IS NOT NULL AND moment IS NULL AS repaired
FROM judged
