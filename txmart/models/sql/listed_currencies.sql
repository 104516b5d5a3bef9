-- The currencies that have a type, with their region and their rate in units per US dollar where they have one.
SELECT * FROM (VALUES
    ('USD', 'major', 'North America', 1),
    ('EUR', 'major', 'Europe', 0.85),
    ('GBP', 'major', 'Europe', 0.73),
    ('JPY', 'major', 'Asia', 110),
    ('CHF', 'major', NULL, NULL),
    ('CAD', 'major', NULL, NULL),
    ('AUD', 'major', NULL, NULL),
    ('CNY', 'emerging', 'Asia', 6.45),
    ('INR', 'emerging', 'Asia', 74.5),
    ('BRL', 'emerging', 'South America', 5.2),
    ('MXN', 'emerging', 'North America', 20)
) AS listed (currency, kind, area, rate)
