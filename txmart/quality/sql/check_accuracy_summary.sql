SELECT rule_name, count(source_system) AS failures, count(source_system) = 0 AS passed
FROM (SELECT unnest(['amount_range', 'currency', 'category', 'date_range', 'future']) AS rule_name)
LEFT JOIN ${check_accuracy} USING (rule_name)
GROUP BY rule_name
