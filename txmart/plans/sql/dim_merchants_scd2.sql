WITH kinds (priority, kind, words) AS (
    VALUES (1, 'financial', 'bank|credit'), (2, 'retail', 'store|market'), (3, 'food_service', 'restaurant|cafe'),
        (4, 'automotive', 'gas|fuel'), (5, 'hospitality', 'hotel|travel'), (6, 'healthcare', 'medical|health')
),
sightings AS (
    SELECT merchant, run_no, min(category) AS merchant_category,
        coalesce(arg_min(kind, priority), 'other') AS business_type
    FROM (SELECT DISTINCT merchant, category, run_no FROM ${staged_per_run} WHERE merchant IS NOT NULL)
    LEFT JOIN kinds ON regexp_matches(lower(merchant), words)
    GROUP BY merchant, run_no
)
SELECT merchant AS merchant_id, min(run_no) AS from_run, nullif(max(run_no) + 1, 4) AS to_run,
    max(run_no) = 3 AS is_current,
    merchant_category, business_type,
    if(
        business_type IN ('financial', 'healthcare')
            OR business_type = 'retail' AND merchant_category IN ('groceries', 'utilities'),
        'low', 'medium'
    ) AS risk_rating
FROM (SELECT *, run_no - row_number() OVER (PARTITION BY merchant, merchant_category ORDER BY run_no) AS stretch
    FROM sightings)
GROUP BY merchant, merchant_category, business_type, stretch
