WITH kinds (priority, kind, words) AS (
    VALUES (1, 'financial', 'bank|credit'), (2, 'retail', 'store|market'), (3, 'food_service', 'restaurant|cafe'),
        (4, 'automotive', 'gas|fuel'), (5, 'hospitality', 'hotel|travel'), (6, 'healthcare', 'medical|health')
),
merchants AS (
    SELECT merchant, min(category) AS merchant_category, coalesce(arg_min(kind, priority), 'other') AS business_type
    FROM (SELECT DISTINCT merchant, category FROM ${stg_transactions_unified})
    LEFT JOIN kinds ON regexp_matches(lower(merchant), words)
    GROUP BY merchant
)
SELECT md5(coalesce(merchant, '_null_')) AS merchant_key, merchant AS merchant_id, merchant AS merchant_name,
    merchant_category, business_type,
    if(
        business_type IN ('financial', 'healthcare')
            OR business_type = 'retail' AND merchant_category IN ('groceries', 'utilities'),
        'low', 'medium'
    ) AS risk_rating,
    'Unknown' AS location_city, 'Unknown' AS location_state, 'USA' AS location_country,
    true AS is_active, true AS is_current
FROM merchants
