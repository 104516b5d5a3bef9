SELECT user_id, category_name, user_key, 1 / count(*) OVER (PARTITION BY user_id) AS weight
FROM (
    SELECT DISTINCT user_id, user_key, lower(trim(unnest(split(preferred_categories, ',')), ' ')) AS category_name
    FROM ${dim_users}
)
WHERE category_name <> ''
