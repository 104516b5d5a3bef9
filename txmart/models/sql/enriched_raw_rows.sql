-- Every raw transaction row with the columns of the intermediate layer.
SELECT *,
    ['low_value', 'medium_value', 'high_value'][1 + coalesce((amount > 100)::INT + (amount > 1000)::INT, 0)]
        AS transaction_tier,
    tx_timestamp::DATE::TIMESTAMP AS transaction_date,
    date_trunc('hour', tx_timestamp) AS transaction_hour,
    (dayofweek(tx_timestamp) + 1)::INT AS day_of_week
FROM ${hashed_raw_rows}
