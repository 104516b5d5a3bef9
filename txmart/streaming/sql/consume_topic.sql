SELECT tx_id, user_id, amount, currency, merchant, category, tx_timestamp, received_at AS ingested_at
FROM ${first_messages}
