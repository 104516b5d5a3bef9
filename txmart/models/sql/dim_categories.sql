WITH listed (names, category_group, business_unit) AS (
    VALUES (['groceries', 'utilities', 'rent'], 'essential', 'operations'),
        (['entertainment', 'travel', 'shopping'], 'discretionary', 'marketing'),
        (['salary', 'investment'], 'income', 'finance'),
        (['transport', 'health'], 'lifestyle', 'hr')
)
SELECT md5(coalesce(category, '_null_')) AS category_key, category AS category_name,
    coalesce(listed.category_group, 'other') AS category_group,
    if(listed.category_group = 'income', 'income', 'expense') AS category_type,
    coalesce(listed.business_unit, 'general') AS business_unit,
    true AS is_active, true AS is_current
FROM (SELECT DISTINCT category FROM ${stg_transactions_unified})
LEFT JOIN listed ON list_contains(names, category)
