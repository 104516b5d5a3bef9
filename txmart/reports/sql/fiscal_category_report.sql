SELECT ['category', 'group', 'quarter', 'year'][1 + bit_count(grouping(fiscal_quarter, category_group, category))]
    AS row_level,
    fiscal_year, fiscal_quarter, category_group, category,
    count(*) AS transaction_count, sum(amount)::DECIMAL(28, 2) AS total_amount
FROM ${payments} JOIN ${dim_dates} ON full_date = tx_timestamp::DATE
GROUP BY fiscal_year, ROLLUP (fiscal_quarter, category_group, category)
