WITH RECURSIVE cleaned AS (
    SELECT user_id, nullif(lower(trim(COLUMNS(['email', 'first_name', 'last_name', 'city', 'state']), ' ')), '')
    FROM ${dim_users}
),
claims AS (
    SELECT user_id, identifier
    FROM (SELECT user_id, unnest([[email], [first_name, last_name, city, state]]) AS identifier FROM cleaned)
    WHERE list_count(identifier) = len(identifier)
),
links AS (
    SELECT DISTINCT a.identifier AS one, b.identifier AS other FROM claims AS a JOIN claims AS b USING (user_id)
),
reach (identifier, holder) AS (
    SELECT identifier, min(user_id) FROM claims GROUP BY identifier
    UNION
    SELECT other, holder FROM reach JOIN links ON one = identifier
)
SELECT user_id, coalesce(min(holder), user_id) AS person_id, count(*) OVER (PARTITION BY person_id) AS account_count
FROM cleaned LEFT JOIN claims USING (user_id) LEFT JOIN reach USING (identifier)
GROUP BY user_id
