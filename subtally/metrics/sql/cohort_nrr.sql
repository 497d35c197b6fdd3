WITH yearly AS (
    SELECT start_month AS month, sum(annual_value) AS begun,
           sum(if(is_active, annual_value, 0)) AS kept
    FROM $subscription_values
    GROUP BY ALL
)
SELECT month,
       ((begun * 1000)::HUGEINT // 12 * 0.001)::DECIMAL(18, 2) AS starting_mrr,
       ((kept * 1000)::HUGEINT // 12 * 0.001)::DECIMAL(18, 2) AS retained_mrr,
       ((kept * 1000000)::HUGEINT // nullif(begun * 100, 0)::HUGEINT * 0.01)::DECIMAL(18, 1)
           AS nrr_pct
FROM yearly
