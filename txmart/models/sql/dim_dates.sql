SELECT md5(day::VARCHAR) AS date_key, day AS full_date,
    year(day)::INT AS year, quarter(day)::INT AS quarter, month(day)::INT AS month, strftime(day, '%b') AS month_name,
    week(day)::INT AS week_of_year, dayofyear(day)::INT AS day_of_year,
    (dayofweek(day) + 1)::INT AS day_of_week, strftime(day, '%a') AS day_name,
    isodow(day) > 5 AS is_weekend, day IN ('2024-01-01', '2024-07-04', '2024-12-25') AS is_holiday,
    (year(day) + month(day) // 7)::INT AS fiscal_year,
    ((month(day) + 5) % 12 + 1)::INT AS fiscal_month,
    ((quarter(day) + 1) % 4 + 1)::INT AS fiscal_quarter
FROM (SELECT DATE '2024-01-01' + step::INT AS day FROM range(1000) AS steps (step))
