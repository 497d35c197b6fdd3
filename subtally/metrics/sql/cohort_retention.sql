SELECT cohort, cohort_size,
       max(pct) FILTER (age = 1) AS pct_m1,
       max(pct) FILTER (age = 3) AS pct_m3,
       max(pct) FILTER (age = 6) AS pct_m6,
       max(pct) FILTER (age = 12) AS pct_m12
FROM $retention_cells
GROUP BY ALL
