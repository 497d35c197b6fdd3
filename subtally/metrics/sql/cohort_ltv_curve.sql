WITH members AS ($signup_cohorts), grid AS (
    SELECT cohort_month AS cohort, cohort_size,
           unnest(range(date_diff('month', cohort_month, $as_of::DATE)))::INTEGER AS months_since
    FROM (SELECT DISTINCT cohort_month, cohort_size FROM members)
), collected AS (
    SELECT cohort_month AS cohort,
           greatest(date_diff('month', cohort_month, processed_at::DATE), 0) AS age,
           sum(amount) AS paid
    FROM payments JOIN members USING (customer_id)
    WHERE status = 'succeeded' AND processed_at < $as_of
    GROUP BY ALL
)
SELECT grid.cohort, months_since, cohort_size,
       coalesce(paid, 0)::DECIMAL(18, 2) AS revenue,
       (sum(revenue) OVER (PARTITION BY grid.cohort ORDER BY months_since))::DECIMAL(18, 2)
           AS cumulative_revenue,
       ((cumulative_revenue * 1000)::HUGEINT // cohort_size * 0.001)::DECIMAL(18, 2) AS ltv
FROM grid LEFT JOIN collected ON collected.cohort = grid.cohort AND age = months_since
