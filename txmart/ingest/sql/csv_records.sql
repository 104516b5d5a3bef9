-- Every line below the header of a landed CSV file: its fields, their typed values, and why it is rejected, if it is.
WITH lines AS (
    SELECT *, contains(lower(file_name), 'user_registrations') AS of_users
    FROM landing_lines
    WHERE ends_with(file_name, '.csv')
    QUALIFY line_no > min(line_no) OVER (PARTITION BY file_name)
),
cut AS (
    SELECT *,
        regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') AS well_quoted,
        [if(text IN ('', 'NULL', 'null'), NULL, text) FOR text IN [
            if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ]] AS fields
    FROM lines
),
typed AS (
    SELECT *, fields[if(of_users, 12, 7)] AS time_text,
        if(regexp_full_match(fields[3], '[+-]?\d+(\.\d+)?'), try_cast(fields[3] AS DECIMAL(18, 2)), NULL) AS amount,
        if(regexp_full_match(fields[5], '[+-]?\d+'), try_cast(fields[5] AS INT), NULL) AS age,
        CASE lower(fields[14]) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_active,
        if(
            regexp_full_match(time_text,
                '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?'),
            try_cast(regexp_replace(time_text, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP), NULL
        ) AS moment
    FROM cut
)
SELECT *, if(of_users, 'raw_user_registrations', 'raw_transactions_batch') AS target_table,
    CASE
        WHEN NOT well_quoted THEN 'quoting'
        WHEN len(fields) <> if(of_users, 15, 7) THEN 'field_count'
        WHEN time_text IS NOT NULL AND moment IS NULL THEN 'value'
        WHEN NOT of_users AND fields[3] IS NOT NULL AND amount IS NULL THEN 'value'
        WHEN of_users AND (fields[5] IS NOT NULL AND age IS NULL OR fields[14] IS NOT NULL AND is_active IS NULL)
            THEN 'value'
    END AS reason
FROM typed
