WITH figures AS (
    SELECT 'churn' AS metric, month, churn_rate_pct AS figure FROM $monthly_churn
    UNION ALL
    SELECT 'nrr', month, nrr_pct FROM $cohort_nrr
    UNION ALL
    SELECT 'retention_m' || unnest([0, 1, 3, 6, 12]), cohort,
           unnest([pct_m0, pct_m1, pct_m3, pct_m6, pct_m12])
    FROM $mature_cohort_retention
)
SELECT metric, month, figure::DECIMAL(18, 2) AS value,
       CASE
           WHEN metric = 'churn' THEN if(figure > 5, 'red', if(figure > 2, 'amber', 'green'))
           WHEN metric = 'nrr' THEN if(figure >= 100, 'green', if(figure >= 80, 'amber', 'red'))
           WHEN figure IS NULL THEN 'pending'
           WHEN figure >= 80 THEN 'high'
           WHEN figure >= 60 THEN 'good'
           WHEN figure >= 40 THEN 'fair'
           ELSE 'low'
       END AS band
FROM figures
