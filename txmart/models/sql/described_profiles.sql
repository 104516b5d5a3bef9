-- Every raw and every archived profile with its age band and region. Raw rows have no snapshot_at.
SELECT *,
    CASE
        WHEN age <= 24 THEN '18-24'
        WHEN age <= 64 THEN concat((age - 5) // 10, '5-', (age + 5) // 10, '4')
        ELSE '65+'
    END AS age_group,
    CASE
        WHEN list_contains(split('ME NH VT MA RI CT NY NJ PA', ' '), state) THEN 'Northeast'
        WHEN list_contains(split('OH IN IL MI WI MN IA MO ND SD NE KS', ' '), state) THEN 'Midwest'
        WHEN list_contains(split('DE MD DC VA WV NC SC GA FL KY TN AL MS AR LA OK', ' '), state) THEN 'South'
        WHEN list_contains(split('MT ID WY CO NM AZ UT NV WA OR CA AK HI', ' '), state) THEN 'West'
        ELSE 'Other'
    END AS region
FROM (SELECT * FROM user_extracts UNION ALL BY NAME SELECT * FROM raw_user_registrations)
