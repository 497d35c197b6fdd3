SELECT cohort, cohort_size,
       max(pct) FILTER (has_arrived AND age = 0) AS pct_m0,
       max(pct) FILTER (has_arrived AND age = 1) AS pct_m1,
       max(pct) FILTER (has_arrived AND age = 3) AS pct_m3,
       max(pct) FILTER (has_arrived AND age = 6) AS pct_m6,
       max(pct) FILTER (has_arrived AND age = 12) AS pct_m12
FROM $retention_cells
GROUP BY ALL
