-- Each reviewed transaction's latest decided verdict.
SELECT tx_id, last(is_fraud ORDER BY reviewed_at, review_id) AS is_fraud
FROM fraud_reviews
WHERE is_fraud IS NOT NULL
GROUP BY tx_id
