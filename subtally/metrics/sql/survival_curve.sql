WITH lives AS (
    SELECT plan, billing_cycle, coalesce(cancelled_at <= $as_of, false) AS is_over,
           (epoch_us(if(is_over, cancelled_at, $as_of)) - epoch_us(started_at)) // 86400000000
               AS days
    FROM $subscription_values
    WHERE started_at <= $as_of AND coalesce(cancelled_at >= started_at, true)
), endings AS (
    SELECT plan, billing_cycle, days::INTEGER AS tenure_days, count(*) AS ended
    FROM lives WHERE is_over GROUP BY ALL
), steps AS (
    SELECT plan, billing_cycle, tenure_days, count(*) AS at_risk, ended
    FROM endings JOIN lives USING (plan, billing_cycle)
    WHERE days >= tenure_days
    GROUP BY ALL
)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY plan, billing_cycle ORDER BY tenure_days)
              AS survival
FROM steps
