SELECT cohort, country, age::INTEGER AS months_since,
       count(*) AS cohort_size,
       count(*) FILTER (is_retained) AS retained,
       (retained * 10000 // cohort_size * 0.01)::DECIMAL(18, 1) AS retention_pct
FROM $retention_checks LEFT JOIN customers ON id = customer_id
WHERE age < date_diff('month', cohort, $as_of::DATE)
GROUP BY cohort, country, age
