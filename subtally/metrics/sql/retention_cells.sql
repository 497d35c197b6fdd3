SELECT cohort, age, count(*) AS cohort_size, max(moment) <= $as_of AS has_arrived,
       (count(*) FILTER (is_retained) * 10000 // count(*) * 0.01)::DECIMAL(18, 1) AS pct
FROM $retention_checks
GROUP BY cohort, age
