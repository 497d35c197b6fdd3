WITH figures AS (
    SELECT coalesce(mrr, 0) AS mrr, coalesce(arr, 0) AS arr,
           ((summary.arr * 1000)::HUGEINT // nullif(12 * active_subscriptions, 0) * 0.001)
               ::DECIMAL(18, 2) AS overall_arpu,
           coalesce((SELECT churn_rate_pct FROM $monthly_churn ORDER BY month DESC LIMIT 1), 0)
               ::DECIMAL(18, 1) AS churn,
           floor(coalesce((SELECT nrr_pct FROM $cohort_nrr ORDER BY month DESC LIMIT 1), 100) + 0.5)
               ::BIGINT AS nrr
    FROM $mrr_summary AS summary
)
SELECT mrr, arr, floor(coalesce(overall_arpu, 0) + 0.5)::BIGINT AS arpu,
       churn, (100 - churn)::DECIMAL(18, 1) AS renewal_pct,
       ltv, nrr, mrr_growth_pct, total_growth_pct,
       churn > 5 AS churn_warning, nrr < 100 AS nrr_warning
FROM figures POSITIONAL JOIN $average_top_ltv POSITIONAL JOIN $mrr_growth
