SELECT
    ['age_group,income_bracket,region', 'age_group,income_bracket', 'age_group,region', 'age_group',
        'income_bracket,region', 'income_bracket', 'region', 'all'][1 + grouping(age_group, income_bracket, region)]
            AS grouped_by,
    age_group, income_bracket, region, count(*) AS transaction_count, count(DISTINCT user_id) AS user_count,
    sum(amount)::DECIMAL(28, 2) AS total_amount, sum(amount)::DOUBLE / count(amount) AS avg_amount
FROM ${payments}
WHERE known_user
GROUP BY CUBE (age_group, income_bracket, region)
HAVING count(*) > 0
